"""Cases that the tables do not hold: stray quotes, padded cells, moved values, trailing text, reruns. All rows are made up."""

from pyspark.sql import functions as F

from quayside.operators.files import merge_csv_folders
from quayside.operators.migrate import fingerprints
from quayside.operators.search import search_text, search_user
from quayside.plans.search import append_search_log
from quayside.sinks import csv_sink
from quayside.sources.delimited import csv_records
from quayside.streaming.cdc import is_json_object


def files(spark, **bodies):
    return spark.createDataFrame([(k, bytearray(v.encode())) for k, v in bodies.items()], "file_path string, body binary")


def test_a_quote_inside_a_cell_is_text(spark):
    text = 'id,name,end\n1,5" pipe,b\n2,7" tube,d\r\n3,"a, ""b""\nc",\n"4"x,"open,z\n5,,la"st'
    rows = {r["record"]: r["fields"] for r in csv_records(files(spark, a=text)).collect()}
    assert rows == {1: ["1", '5" pipe', "b"], 2: ["2", '7" tube', "d"], 3: ["3", 'a, "b"\nc', ""], 4: ['"4"x', '"open', "z"], 5: ["5", "", 'la"st']}


def test_a_quoted_header_is_accepted_once(spark):
    rows, rejected = merge_csv_folders(files(spark, a='"id","v"\n1,x\n', b="v,other\n2,y\n", c=""), ["id", "v"])
    assert [(r["id"], r["v"]) for r in rows.collect()] == [("1", "x")]
    assert [r["file_path"] for r in rejected.collect()] == ["b"]


def test_written_cells_keep_their_spaces(spark, scratch):
    csv_sink(spark.createDataFrame([("  a ", "b")], "x string, y string"), f"{scratch}/csv", single_file=True)
    assert [r["value"] for r in spark.read.text(f"{scratch}/csv").collect()] == ["x,y", "  a ,b"]


def test_a_value_moved_between_columns_changes_the_fingerprint(spark):
    one, other = (spark.createDataFrame([row], "id int, a string, b string") for row in ((1, "x", None), (1, None, "x")))
    assert fingerprints(one, 1).collect() != fingerprints(other, 1).collect()


def test_a_microsecond_changes_the_fingerprint(spark):
    one, other = (spark.sql(f"select timestamp'2026-03-05 01:00:00.123{n}' as t, timestamp_ntz'2026-03-05 01:00:00.5{m}' as u") for n, m in ((456, 1), (999, 1)))
    third = spark.sql("select timestamp'2026-03-05 01:00:00.123456' as t, timestamp_ntz'2026-03-05 01:00:00.500001' as u")
    assert len({fingerprints(df, 1).first()["fingerprint"] for df in (one, other, third)}) == 3


def test_text_behind_an_object_is_not_json(spark):
    values = ['{"a":1}', ' {"a":{}} ', '{"a":1} xyz', '{"a":1},{"b":2}', "[1]", "", '{"a":', None]
    rows = spark.createDataFrame([(v,) for v in values], "value string").select(is_json_object(F.col("value"))).collect()
    assert [r[0] for r in rows] == [True, True] + [False] * 6


def test_a_search_text_may_have_line_breaks(spark):
    row = spark.createDataFrame([("a\nb/c/user",)], "q string").select(search_text(F.col("q")), search_user(F.col("q"))).first()
    assert tuple(row) == ("a\nb/c", "user")


def test_a_logged_request_is_logged_once(spark, scratch):
    log = spark.sql("select 'r1' as request_id, timestamp'2026-03-05 01:00:00' as ts, 'w' as search_word union all select 'r2', timestamp'2026-03-06 01:00:00', 'v'")
    for part in (log.limit(1), log, log):
        append_search_log(part, f"{scratch}/log")
    assert spark.read.parquet(f"{scratch}/log").count() == 2
