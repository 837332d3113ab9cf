"""The applicant feature table: applications enriched with every history's features.

Train and test applications are stacked with a SPLIT flag so each history's
feature table is computed and joined once.  Each feature table is one row per
SK_ID_CURR and leaves its aggregate already hash-partitioned on that key, so
the four left joins shuffle the applications, not the histories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from loanlens.operators.relational import left_enrich
from loanlens.plans.bureau import BUREAU_FEATURES_SQL, bureau_features
from loanlens.plans.card import CARD_FEATURES_SQL, card_features
from loanlens.plans.instalments import INSTALMENT_FEATURES_SQL, instalment_features
from loanlens.plans.pos import POS_FEATURES_SQL, pos_features
from loanlens.sources.tables import Tables

STAGES = ("application", "bureau", "pos", "card", "instalments")


def history_feature_tables(t: Tables, applicants: DataFrame | None = None) -> dict[str, DataFrame]:
    """The four per-applicant history feature tables, in join order; of ``applicants`` (SK_ID_CURR) alone if given."""
    def histories(rows: DataFrame) -> DataFrame:
        return rows if applicants is None else rows.join(applicants, "SK_ID_CURR", "left_semi")

    return {
        "bureau": bureau_features(histories(t.bureau), t.bureau_balance),
        "pos": pos_features(histories(t.pos_cash_balance)),
        "card": card_features(histories(t.credit_card_balance)),
        "instalments": instalment_features(histories(t.installments_payments)),
    }


def stacked_applications(train: DataFrame, test: DataFrame) -> DataFrame:
    """Train and test applications in one table with SPLIT = train/test; TARGET is NULL for test."""
    return (train.withColumn("SPLIT", F.lit("train"))
            .unionByName(test.withColumn("SPLIT", F.lit("test")), allowMissingColumns=True))


def enrich_stages(apps: DataFrame, histories: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The stacked table after each history join, keyed by stage name.

    A history's column that clashes with an earlier one gets ``_x`` (earlier)
    and ``_y`` (later): the two PREV_COUNT features become PREV_COUNT_x (point
    of sale monthly rows) and PREV_COUNT_y (instalment loans).
    """
    out = {"application": apps}
    current = apps
    for stage, table in histories.items():
        current = left_enrich(current, table, "SK_ID_CURR")
        out[stage] = current
    return out


def applicant_feature_stack(t: Tables) -> DataFrame:
    """Train and test applicants in one table (SPLIT column), each history joined once."""
    apps = stacked_applications(t.application_train, t.application_test)
    return enrich_stages(apps, history_feature_tables(t))["instalments"]


def applicant_feature_table(t: Tables) -> DataFrame:
    """Both splits in one table: SK_ID_CURR, SPLIT, then TARGET (NULL for test), application and feature columns."""
    stacked = applicant_feature_stack(t)
    return stacked.select("SK_ID_CURR", "SPLIT", *[c for c in stacked.columns if c not in ("SK_ID_CURR", "SPLIT")])


def scored_applicants(t: Tables) -> DataFrame:
    """The test applicants with all application and feature columns, built from their histories alone."""
    histories = history_feature_tables(t, t.application_test.select("SK_ID_CURR"))
    return enrich_stages(t.application_test, histories)["instalments"]


def shape_audit(t: Tables) -> DataFrame:
    """Rows and columns of the train and test tables after each stage of the feature build.

    The rows are counted while the whole build runs once, so a join that
    repeated or lost applicants would show.
    """
    train, test = t.application_train, t.application_test
    current, seen, widths = stacked_applications(train, test), {}, {}
    first = len(current.columns)
    for stage, table in {"application": None, **history_feature_tables(t)}.items():
        if table is not None:
            current = left_enrich(current, table, "SK_ID_CURR")
        seen[stage], widths[stage] = Observation(stage), len(current.columns) - first
        current = current.observe(seen[stage], *[F.count_if(F.col("SPLIT") == s).alias(s) for s in ("train", "test")])
    current.write.format("noop").mode("overwrite").save()
    rows = [(split, stage, seen[stage].get[split], len(apps.columns) + widths[stage])
            for split, apps in (("train", train), ("test", test)) for stage in STAGES]
    return t.spark.createDataFrame(rows, "SPLIT string, STAGE string, ROWS long, COLUMNS long")


# Equivalent SQL (DuckDB) for the applicant table, composed from the per-history SQL.
def _cte(sql: str) -> str:
    return "(" + sql + ")"


APPLICANT_FEATURE_TABLE_SQL = (
    "WITH b AS " + _cte(BUREAU_FEATURES_SQL) + ", p AS " + _cte(POS_FEATURES_SQL) + ", c AS "
    + _cte(CARD_FEATURES_SQL) + ", i AS " + _cte(INSTALMENT_FEATURES_SQL) + """,
apps AS (SELECT *, 'train' AS SPLIT FROM application_train
         UNION ALL BY NAME SELECT *, 'test' AS SPLIT FROM application_test)
SELECT apps.SK_ID_CURR, apps.SPLIT, apps.* EXCLUDE (SK_ID_CURR, SPLIT),
  b.* EXCLUDE (SK_ID_CURR), p.* EXCLUDE (SK_ID_CURR) RENAME (PREV_COUNT AS PREV_COUNT_x),
  c.* EXCLUDE (SK_ID_CURR), i.* EXCLUDE (SK_ID_CURR) RENAME (PREV_COUNT AS PREV_COUNT_y)
FROM apps
LEFT JOIN b ON apps.SK_ID_CURR = b.SK_ID_CURR LEFT JOIN p ON apps.SK_ID_CURR = p.SK_ID_CURR
LEFT JOIN c ON apps.SK_ID_CURR = c.SK_ID_CURR LEFT JOIN i ON apps.SK_ID_CURR = i.SK_ID_CURR
""")

SHAPE_AUDIT_SQL = """
WITH n AS (SELECT (SELECT count(*) FROM application_train) AS tr, (SELECT count(*) FROM application_test) AS te),
stages(STAGE, added) AS (VALUES ('application', 0), ('bureau', 9), ('pos', 27), ('card', 34), ('instalments', 43))
SELECT 'train' AS SPLIT, STAGE, tr AS ROWS, CAST(27 + added AS BIGINT) AS COLUMNS FROM n, stages
UNION ALL
SELECT 'test' AS SPLIT, STAGE, te AS ROWS, CAST(26 + added AS BIGINT) AS COLUMNS FROM n, stages
"""
