import json

from pyspark.sql import Row
from pyspark.sql import functions as F

from logweave.functions.packing import pack_fields, repack_fields, unpack_field
from logweave.sources.delimited import coerce_numeric, parse_delimited
from logweave.sources.documents import scan_documents
from logweave.sources.sinks import sink_json, sink_parquet_partitioned, sink_text
from logweave.sources.tables import sql_over_views
from logweave.streaming.sources import stream_lines


def test_delimited_fields_by_position(spark):
    # Made-up log lines for the test.
    lines = spark.createDataFrame([Row(line="a|| 7 |x|1.5"), Row(line="b|z"), Row(line="c|y|007|w|n/a")])
    fields = {"name": (0, "text"), "tag": (1, "text"), "n": (2, "int"), "v": (4, "decimal")}
    got = [tuple(r) for r in parse_delimited(lines, "|", fields).collect()]
    assert got == [("a", None, 7, 1.5), ("c", "y", 7, 0.0)]


def test_coerce_numeric(spark):
    df = spark.createDataFrame([Row(a=" 12", b="x"), Row(a="3.5", b="04")])
    got = [tuple(r) for r in coerce_numeric(df, {"a": "decimal", "b": "int"}).collect()]
    assert got == [(12.0, 0), (3.5, 4)]


def test_pack_unpack_repack_round_trip(spark):
    df = spark.createDataFrame([("x", None, 3)], "s string, k string, n long")
    packed = df.select(pack_fields([("sid", F.col("s")), ("kw", F.col("k")), ("n", F.col("n"))]).alias("p"))
    assert packed.first().p == "sid=x|kw=|n=3"
    out = packed.select(repack_fields(F.col("p"), {"n": F.lit(9), "absent": F.lit(1)}).alias("p")).first().p
    assert out == "sid=x|kw=|n=9"
    back = packed.select(unpack_field(F.col("p"), "sid").alias("s"), unpack_field(F.col("p"), "kw").alias("k"))
    assert tuple(back.first()) == ("x", None)


def test_documents_from_json(spark, tmp_path):
    path = tmp_path / "docs.json"
    path.write_text("\n".join(json.dumps(d) for d in [{"a": 1, "b": {"c": "x"}}, {"a": 2}]))
    df = scan_documents(spark, "json", path=str(path))
    assert sorted((r.a, r.b.c if r.b else None) for r in df.collect()) == [(1, "x"), (2, None)]


def test_json_sink_omits_nulls_and_writes_one_file(spark, tmp_path):
    dst = tmp_path / "out"
    sink_json(spark.createDataFrame([("p", 2), (None, 1)], "provincename string, ct long"), str(dst))
    files = [f for f in dst.iterdir() if f.name.startswith("part-")]
    assert len(files) == 1
    assert sorted(files[0].read_text().splitlines()) == ['{"ct":1}', '{"provincename":"p","ct":2}']


def test_text_and_partitioned_sinks(spark, tmp_path):
    df = spark.createDataFrame([("a", 1), (None, 2)], "k string, v long")
    sink_text(df, str(tmp_path / "t"), ",", wrap=("(", ")"), single_file=True)
    text = [f for f in (tmp_path / "t").iterdir() if f.name.startswith("part-")][0].read_text()
    assert sorted(text.splitlines()) == ["(,2)", "(a,1)"]
    sink_parquet_partitioned(df, str(tmp_path / "p"), "k")
    back = spark.read.parquet(str(tmp_path / "p"))
    assert sorted((r.k or "-", r.v) for r in back.collect()) == [("-", 2), ("a", 1)]


def test_sql_over_named_views(spark):
    a = spark.createDataFrame([(1,), (2,)], "x long")
    assert sql_over_views(spark, "SELECT SUM(x) AS s FROM nums", nums=a).first().s == 3


def test_line_stream_from_text_folder(spark, tmp_path):
    folder = tmp_path / "lines"
    folder.mkdir()
    (folder / "a.txt").write_text("a b\nc\n")
    lines = stream_lines(spark, "text", path=str(folder))
    query = lines.writeStream.format("memory").queryName("line_probe").trigger(availableNow=True).start()
    query.awaitTermination()
    assert sorted(r.value for r in spark.sql("SELECT value FROM line_probe").collect()) == ["a b", "c"]
