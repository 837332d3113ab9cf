"""Streams end equal to the batch jobs, across several micro-batches and a restart."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from loanlens.plans.bureau import bureau_latest_status
from loanlens.plans.card import card_applicant_stats
from loanlens.plans.instalments import instalment_features
from loanlens.plans.pos import pos_latest_snapshot
from loanlens.sources.tables import Tables
from loanlens.streaming import common
from loanlens.streaming import jobs as streams
from loanlens.streaming.common import stream_table
from tests.conftest import rows_of


def _land(df, folder, parts, order):
    """Write a table as several files in a shuffled arrival order (late rows first, say)."""
    df.withColumn("_part", F.pmod(F.xxhash64(order), F.lit(parts))).repartition(parts, "_part") \
        .drop("_part").write.mode("overwrite").parquet(folder)
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


@pytest.fixture(autouse=True, params=[1, 2, 20])
def snapshots(request, monkeypatch):
    """Every stream is also tested with a snapshot after each or every second micro-batch."""
    monkeypatch.setattr(common.log_batches, "__defaults__", (None, None, request.param))


def _two_phase(spark, table, name, order, start, result):
    """Stream the first half of the files, stop, add the rest, resume from the same checkpoint."""
    work = tempfile.mkdtemp(prefix="stream-")
    staged, landing = f"{work}/staged", f"{work}/landing"
    files = _land(table, staged, 4, order)
    os.makedirs(landing)
    for f in files[:2]:
        os.link(f"{staged}/{f}", f"{landing}/{f}")
    checkpoint, log = f"{work}/checkpoint", f"{work}/log"
    streams.run(start(stream_table(spark, landing, name, files_per_batch=1), checkpoint, log))
    for f in files[2:]:
        os.link(f"{staged}/{f}", f"{landing}/{f}")
    streams.run(start(stream_table(spark, landing, name, files_per_batch=1), checkpoint, log))
    # A third run finds nothing new and must not double count.
    streams.run(start(stream_table(spark, landing, name, files_per_batch=1), checkpoint, log))
    return result(spark, log)


def test_instalment_stream_equals_batch(spark, odd):
    payments = Tables(spark, odd).installments_payments
    got = _two_phase(spark, payments, "installments_payments", "SK_ID_PREV",
                     streams.instalment_features_stream, streams.instalment_features_result)
    assert rows_of(got) == rows_of(instalment_features(payments))


def test_bureau_status_stream_equals_batch(spark, odd):
    balance = Tables(spark, odd).bureau_balance
    got = _two_phase(spark, balance, "bureau_balance", "_seq", streams.bureau_latest_status_stream,
                     streams.bureau_latest_status_result)
    assert rows_of(got) == rows_of(bureau_latest_status(balance))


def test_card_stream_equals_batch(spark, odd):
    card = Tables(spark, odd).credit_card_balance
    got = _two_phase(spark, card, "credit_card_balance", "MONTHS_BALANCE", streams.card_delinquency_stream,
                     streams.card_delinquency_result)
    assert rows_of(got) == rows_of(card_applicant_stats(card).select("SK_ID_CURR", "DPD_COUNT", "AVG_DPD"))


def test_pos_snapshot_stream_equals_batch(spark, odd):
    pos = Tables(spark, odd).pos_cash_balance
    got = _two_phase(spark, pos, "pos_cash_balance", "MONTHS_BALANCE", streams.pos_latest_snapshot_stream,
                     streams.pos_latest_snapshot_result)
    assert rows_of(got) == rows_of(pos_latest_snapshot(pos))


def test_alerts_are_emitted_once(spark, odd):
    payments = Tables(spark, odd).installments_payments
    got = _two_phase(spark, payments, "installments_payments", "_seq", streams.underpayment_alerts_stream,
                     lambda s, out: s.read.parquet(out))
    want = payments.where(F.col("AMT_PAYMENT") < F.col("AMT_INSTALMENT")).select(
        "_seq", "SK_ID_PREV", "SK_ID_CURR", "NUM_INSTALMENT_NUMBER",
        (F.col("AMT_INSTALMENT") - F.col("AMT_PAYMENT")).alias("SHORTFALL"))
    assert rows_of(got) == rows_of(want)


def test_old_batches_are_not_read_again(spark, tmp_path):
    write = common.log_batches(str(tmp_path), combine=streams.newest_card_sums, every=3)
    state = lambda loan, late: spark.createDataFrame([(1, loan, late)], "SK_ID_CURR long, SK_ID_PREV long, late long")
    for batch_id in range(8):
        write(state(batch_id % 2, batch_id), batch_id)
    write(state(1, 7), 7)  # a batch is replayed after a restart
    log = common.read_log(spark, str(tmp_path))
    assert {f.split("/")[-2] for f in log.inputFiles()} == {"_snapshot=5", "_batch=6", "_batch=7"}
    assert rows_of(streams.newest_card_sums(log).select("SK_ID_PREV", "late")) == [(0, 6), (1, 7)]
    (tmp_path / "_snapshot=5" / "_SUCCESS").unlink()  # as if it had not been finished
    assert "_snapshot=2" in {f.split("/")[-2] for f in common.read_log(spark, str(tmp_path)).inputFiles()}
