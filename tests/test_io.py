"""Delimited exports, the upsert store and latest-version merging."""

import datetime as dt

from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from blightwatch.operators import models
from blightwatch.operators.latest import latest_per_key
from blightwatch.plans import feeds
from blightwatch.session import fresh_path
from blightwatch.sources import delimited, store
from blightwatch.sources.schemas import CRIMES


def _write_text(path, text):
    path.write_text(text, encoding="utf-8", newline="")


def test_multiline_export_keeps_rows_and_text(spark, tmp_path):
    # Made-up crime export rows for the test: separators, quotes, CR LF and Unicode inside fields.
    header = ",".join(f.name for f in CRIMES.fields)
    row1 = '7,"I-1","ASSAULT","says ""hi"", then\r\nleaves",3,2015-01-02T03:04:05.000006+00:00,3,,5,"C1","Né, a",,"12 OAK ST",-83.1,42.3,"12 OAK ST\n(42.3, -83.1)"'
    row2 = '8,"I-2","THEFT","  padded  ",,2016-12-31T23:59:59.000000-05:00,23,1,2,,,0.5,"x",,,'
    _write_text(tmp_path / "part-0.csv", "\n".join([header, row1, row2]) + "\n")
    rows = delimited.read_crimes_csv(spark, str(tmp_path)).orderBy("CASEID").collect()
    assert len(rows) == 2
    assert rows[0].OFFENSEDESCRIPTION == 'says "hi", then\r\nleaves'
    assert rows[0].NEIGHBORHOOD == "Né, a" and rows[0].CENSUSTRACT is None and rows[0].SCA is None
    assert rows[0].LOCATION == "12 OAK ST\n(42.3, -83.1)"
    assert rows[0].INCIDENTDATE == dt.datetime(2015, 1, 2, 3, 4, 5, 6)
    assert rows[1].OFFENSEDESCRIPTION == "  padded  " and rows[1].LAT is None
    assert rows[1].INCIDENTDATE == dt.datetime(2017, 1, 1, 4, 59, 59)


def test_tab_separated_permits(spark, tmp_path):
    from blightwatch.sources.schemas import PERMITS

    header = "\t".join(f.name for f in PERMITS.fields)
    # Made-up permit row for the test: a tab and a line break inside quoted fields.
    row = '"BLD1"\t2014-05-06T00:00:00.000000+00:00\t\t\t"1 A ST"\t"0759."\t"X"\t\t"$1,500.00"\t"DISM"\t"a\tb\nc; ""q"""\t"O"\t"C"\t"1 A ST\nLAKEPORT, MI\n(42.3, -83.1)"\t'
    _write_text(tmp_path / "p.tsv", header + "\n" + row + "\n")
    got = delimited.read_permits_tsv(spark, str(tmp_path)).first()
    assert got.PERMIT_DESCRIPTION == 'a\tb\nc; "q"' and got.owner_location is None and got.PERMIT_ISSUED is None


def test_latest_per_key_prefers_newest_and_ignores_order(spark):
    def t(h):
        return dt.datetime(2016, 1, 1, h)

    rows = [(1, "Open", "2", t(1)), (1, "Closed", "5", t(3)), (1, "Closed", "5", t(3)), (2, "Open", None, None), (2, "Acknowledged", "1", t(2))]
    df = spark.createDataFrame(rows, "ticket_id long, ticket_status string, rating string, t timestamp")
    got = {r.ticket_id: (r.ticket_status, r.rating) for r in latest_per_key(df, "ticket_id", ["t"], df.columns).collect()}
    assert got == {1: ("Closed", "5"), 2: ("Acknowledged", "1")}
    shuffled = latest_per_key(df.repartition(3).orderBy(F.rand(7)), "ticket_id", ["t"], df.columns)
    assert shuffled.exceptAll(latest_per_key(df, "ticket_id", ["t"], df.columns)).count() == 0


def test_calls_merge_in_batches_equals_one_merge(spark, sf001):
    from blightwatch.sources.tables import read_calls

    calls = read_calls(spark, sf001)
    once = feeds.upsert_calls_latest(spark, sf001)
    path = fresh_path(spark, "tickets")
    first, second = calls.randomSplit([0.5, 0.5], seed=3)
    feeds.merge_calls_into(spark, second, path, batch_id=1)
    feeds.merge_calls_into(spark, first, path, batch_id=2)
    again = feeds.merge_calls_into(spark, first, path, batch_id=2)
    assert again.count() == calls.select("ticket_id").distinct().count()
    assert again.exceptAll(once).count() == 0 and once.exceptAll(again).count() == 0


def test_store_batch_replay_is_idempotent(spark):
    path = fresh_path(spark, "store")
    df = spark.createDataFrame([("a", 1), ("b", 2)], "building string, n int")
    store.write_batch(df, path, 0)
    store.write_batch(spark.createDataFrame([("a", 5)], "building string, n int"), path, 1)
    store.write_batch(spark.createDataFrame([("a", 5)], "building string, n int"), path, 1)
    got = {r.building: r.n for r in store.current_rows(spark, path, "building").collect()}
    assert got == {"a": 5, "b": 2}


def test_snapshot_holds_current_rows(spark):
    path = fresh_path(spark, "store")
    store.write_batch(spark.createDataFrame([("a", 1), ("b", 2)], "building string, n int"), path, 0)
    store.write_batch(spark.createDataFrame([("a", 3)], "building string, n int"), path, 1)
    snap = store.snapshot(spark, path, "building", fresh_path(spark, "snapshot"))
    assert {r.building: r.n for r in snap.collect()} == {"a": 3, "b": 2}


def test_written_tables_never_replace_a_given_folder(spark):
    import pytest

    from blightwatch.plans.output import write_table

    path = fresh_path(spark, "given")
    df = spark.createDataFrame([(1,)], "x int")
    write_table(df, path)
    with pytest.raises(Exception):
        write_table(df, path)
    assert spark.read.parquet(path).count() == 1


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" and self.value else default


class _Context:
    def __init__(self, master):
        self.master = master
        self.folder = None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = "file:" + folder + "/run"


class _Session:
    """Just the session surface the shared-folder helper reads; made up for the test."""

    def __init__(self, master, configured=None):
        self.conf = _Conf(configured)
        self.sparkContext = _Context(master)


def test_shared_folder_comes_from_the_session_setting():
    from blightwatch.session import shared_dir

    assert shared_dir(_Session("yarn", "hdfs://cluster/checkpoints/")) == "hdfs://cluster/checkpoints"


def test_local_session_without_setting_gets_its_own_folder():
    from blightwatch.session import shared_dir

    session = _Session("local[2]")
    folder = shared_dir(session)
    assert folder.startswith("file:") and session.sparkContext.getCheckpointDir() is not None


def test_cluster_session_without_setting_is_refused():
    import pytest

    from blightwatch.session import shared_dir

    with pytest.raises(RuntimeError):
        shared_dir(_Session("yarn"))


def test_an_export_is_parsed_once_and_its_rows_are_reported(spark, tmp_path, caplog):
    (tmp_path / "crimes.csv").write_text(",".join(CRIMES.fieldNames()) + "\n" + "7" + "," * (len(CRIMES) - 1) + "\n")
    with caplog.at_level("INFO"):
        table = feeds.ingest_export(spark, delimited.read_crimes_csv(spark, f"{tmp_path}/crimes.csv"), "crimes")
    assert "crimes: read 1 rows" in caplog.text
    assert [r.CASEID for r in table.collect()] == [7]


def test_models_score_in_a_session_that_has_ingested(spark, tmp_path):
    (tmp_path / "crimes.csv").write_text(",".join(CRIMES.fieldNames()) + "\n" + "7" + "," * (len(CRIMES) - 1) + "\n")
    feeds.ingest_export(spark, delimited.read_crimes_csv(spark, f"{tmp_path}/crimes.csv"), "crimes")
    rows = spark.createDataFrame([(str(i), Vectors.dense(i % 5), float(i % 2)) for i in range(20)], ["id", "features", "label"])
    assert models.score(models.estimator("logistic_regression").fit(rows), rows).count() == 20
