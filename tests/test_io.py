"""CSV extracts keep every value, including awkward text."""

from loanlens.plans.applicant import applicant_feature_table
from loanlens.sources.csv import csv_roundtrip, csv_sink
from loanlens.sources.schemas import BUREAU
from loanlens.sources.tables import ALL_TABLES, Tables, import_extracts
from tests.conftest import rows_of


def test_awkward_text_survives_csv(spark, tmp_path):
    # Made-up bureau rows whose text fields are deliberately awkward for CSV.
    base = [None] * len(BUREAU.fieldNames())
    texts = ["two\nlines", "carriage\rreturn", "Active ", " closed", "", None, "Café & Bar", 'say "hi", then go', "a,b", "ünïcode ✓"]
    rows = []
    for i, text in enumerate(texts):
        row = list(base)
        row[0], row[1], row[2], row[3] = i, 100 + i, 5000 + i, text
        row[7] = 0.1 + i / 3
        rows.append(tuple(row))
    df = spark.createDataFrame(rows + rows[:2], BUREAU)
    back = csv_roundtrip(df, str(tmp_path / "bureau"), BUREAU)
    assert rows_of(back, digits=17) == rows_of(df, digits=17)


def test_extract_scan_keeps_file_order_and_reads_na_tokens(spark, tmp_path):
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    from loanlens.sources.csv import csv_extract_scan

    folder = tmp_path / "extract"
    folder.mkdir()
    # Made-up extract split over three files; "NA" and "null" are missing-value tokens.
    expected = []
    for part in range(3):
        lines = ["SK_ID_CURR,STATUS"]
        for i in range(40):
            status = ["C", "NA", "0", "null", "X "][i % 5]
            lines.append(f"{part * 1000 + i},{status}")
            expected.append((part * 1000 + i, None if status in ("NA", "null") else status))
        (folder / f"part-{part:05d}.csv").write_text("\n".join(lines) + "\n")
    schema = StructType([StructField("_seq", LongType()), StructField("SK_ID_CURR", LongType()),
                         StructField("STATUS", StringType())])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        got = csv_extract_scan(spark, str(folder), schema, str(tmp_path / "work")).orderBy("_seq").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r["_seq"] for r in got] == list(range(len(expected)))
    assert [(r["SK_ID_CURR"], r["STATUS"]) for r in got] == expected


def test_features_from_csv_extracts_equal_those_from_parquet(spark, odd, tmp_path):
    stored = Tables(spark, odd)
    for name in ALL_TABLES:
        df = stored.get(name)
        if "_seq" in df.columns:  # extracts carry the order only as the order of their lines
            df = df.orderBy("_seq").drop("_seq")
        csv_sink(df.select(*reversed(df.columns)).coalesce(1), f"{tmp_path}/{name}.csv")
    import_extracts(spark, str(tmp_path), f"{tmp_path}/imported")
    imported = Tables(spark, f"{tmp_path}/imported")
    for name in ALL_TABLES:
        assert dict(imported.get(name).dtypes) == dict(stored.get(name).dtypes)
    features = applicant_feature_table(imported)
    want = applicant_feature_table(stored)
    assert rows_of(features, want.columns) == rows_of(want)


def test_damaged_lines_are_set_aside_whole(spark, tmp_path):
    from loanlens.sources.tables import read_extract

    # Made-up extract with a short line, a long one and a month that is no number.
    lines = ["SK_ID_BUREAU,MONTHS_BALANCE,STATUS", "1,-1,C", "2,-1", "3,last,0", "4,-2,C,9", "5,-3,X"] + [f"{i},-4,0" for i in range(6, 300)]
    (tmp_path / "extract.csv").write_text("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        rows = read_extract(spark, str(tmp_path / "extract.csv"), "bureau_balance", line_breaks=False, damaged_dir=f"{tmp_path}/damaged")
        assert spark.read.option("header", True).csv(str(tmp_path / "extract.csv")).rdd.getNumPartitions() > 1
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    kept = rows.orderBy("_seq").collect()
    assert [r["SK_ID_BUREAU"] for r in kept] == [1, *range(5, 300)] and [r["_seq"] for r in kept][:2] == [0, 4]
    damaged = {tuple(r) for r in spark.read.parquet(f"{tmp_path}/damaged").collect()}
    assert damaged == {("FIELD_COUNT", "2,-1"), ("TYPE", "3,last,0"), ("FIELD_COUNT", "4,-2,C,9")}


def test_many_tasks_read_texts_with_line_breaks(spark, tmp_path):
    from loanlens.sources.csv import csv_records
    from loanlens.sources.tables import read_extract

    # Made-up statuses with line breaks, quotes and text that looks like lines of the file.
    texts = ["C", "two\nlines", 'a\n5,-1,C\n\n"b","c"\n', "0", 'say "hi",\nthen go', "back\\\\", "\n", 'x"y', "carriage\r\nreturn"]
    rows = [(i, -i, texts[i * 7 % len(texts)]) for i in range(400)]
    quoted = lambda text: '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"' if set(text) & set('\n",\\') and text != 'x"y' else text
    lines = ["SK_ID_BUREAU,MONTHS_BALANCE,STATUS"] + [f"{a},{b},{quoted(c)}" for a, b, c in rows]
    lines.insert(200, "7,-1")
    path = str(tmp_path / "extract.csv")
    (tmp_path / "extract.csv").write_text("\n".join(lines) + "\n", newline="")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        records = csv_records(spark, path, f"{tmp_path}/work")
        assert spark.read.parquet(f"{tmp_path}/work/lines").select("_block").distinct().count() > 10
        got = read_extract(spark, path, "bureau_balance", damaged_dir=f"{tmp_path}/damaged").orderBy("_seq").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r["value"] for r in records.orderBy("_record").collect()] == lines[1:]
    assert [tuple(r)[:3] for r in got] == rows and [r["_seq"] for r in got] == [i + (i >= 199) for i in range(400)]
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/damaged").collect()] == [("FIELD_COUNT", "7,-1")]
