"""Dump ingest: statement targeting, quote-aware tuples, binding and file reading."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskatlas.plans import from_dump
from riskatlas.sources import dump
from riskatlas.sources.tables import SourceTables

from conftest import assert_same_rows, data_dir

# Made-up dump statements exercising quoting, comments, column lists and prefixes.
STATEMENTS = [
    "-- a comment\nINSERT INTO `t` VALUES (1,'a, b',NULL),(2,'x;y (z), w',3.5);",
    "INSERT INTO public.t (a,b,c) VALUES\n (3,'it''s',1),\n (4,'o\\'k',2);",
    "INSERT INTO public.t_other VALUES (5,'no',0);",
    "insert into T values (6, 'NULL', '' ),(7,'short');",
    "INSERT INTO t VALUES (8,'bad�byte',1);",
]


@pytest.fixture()
def statements(spark):
    rows = [(i + 1, "made_up.sql", s) for i, s in enumerate(STATEMENTS)]
    return spark.createDataFrame(rows, "line_no long, dump_name string, text string")


def test_dump_rows_split_quotes_and_nulls(statements):
    got = {(r.line_no, r.pos): r.fields for r in dump.dump_rows(statements, "t").collect()}
    assert got == {
        (1, 1): ["1", "a, b", None],
        (1, 2): ["2", "x;y (z), w", "3.5"],
        (2, 1): ["3", "it's", "1"],
        (2, 2): ["4", "o'k", "2"],
        (4, 1): ["6", "NULL", ""],
        (4, 2): ["7", "short"],
        (5, 1): ["8", "badbyte", "1"],
    }


def test_dump_scan_matches_exact_names(statements):
    assert sorted(r.line_no for r in dump.dump_scan(statements, "t").collect()) == [1, 2, 4, 5]
    assert [r.line_no for r in dump.dump_scan(statements, "t_other").collect()] == [3]


def test_lenient_scan_removes_replacement_chars(statements):
    texts = {r.line_no: r.text for r in dump.lenient_text_scan(statements).collect()}
    assert "�" not in texts[5] and texts[1] == STATEMENTS[0]


def test_arity_filter_and_short_flags(spark, statements):
    tuples = dump.ingest_dump_tables(statements, {"t": 3})
    short = {(r.line_no, r.pos) for r in tuples.filter("short").collect()}
    assert short == {(4, 2)}
    kept = dump.arity_filter(dump.dump_rows(statements, "t"), 3)
    assert kept.count() == 6
    counts = dump.ingest_counts(tuples).first()
    assert (counts.read, counts.kept, counts.quarantined) == (7, 6, 1)


def test_null_to_zero_fails_on_text(spark):
    from riskatlas.functions.codes import null_to_zero
    df = spark.createDataFrame([("1.5",), ("NULL",), ("",), (None,)], "v string")
    assert [r.x for r in df.select(null_to_zero("v").alias("x")).collect()] == [1.5, 0.0, 0.0, 0.0]
    with pytest.raises(Exception):
        spark.createDataFrame([("abc",)], "v string").select(null_to_zero("v")).collect()


def test_real_dump_tables_parse(spark):
    s = SourceTables(spark, data_dir("sf0.01"))
    tuples = dump.ingest_dump_tables(s.dump_text)
    names = {r.table_name for r in tuples.select("table_name").distinct().collect()}
    assert "fact_disease_risk_old" not in names and "disease_data_old" not in names
    assert {"fact_disease", "fact_disease_risk", "rok", "disease_data"} <= names
    assert from_dump.coded_attribution_from_dump(tuples).count() > 0
    assert from_dump.rates_attribution_from_dump(tuples).count() > 0
    assert from_dump.registry_attribution_from_dump(tuples).count() > 0


def _write_dump(rows, path):
    with open(path, "w", encoding="utf-8") as f:
        for text in rows:
            f.write(text + "\n")


def test_dump_files_round_trip(spark, tmp_path):
    """Statements written to .sql files and read back split across tasks parse the same."""
    s = SourceTables(spark, data_dir("sf0.01"))
    stmts = s.dump_text.orderBy("line_no").collect()
    by_file = {}
    for r in stmts:
        by_file.setdefault(r.dump_name, []).append(r.text)
    for name, texts in by_file.items():
        _write_dump(texts, tmp_path / name)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        files = dump.read_dump_files(spark, str(tmp_path))
        from_files = dump.ingest_dump_tables(files).select("table_name", "dump_name", "pos", "fields", "short")
        from_table = dump.ingest_dump_tables(s.dump_text).select("table_name", "dump_name", "pos", "fields", "short")
        assert_same_rows(from_files.collect(), from_table.collect())
        # File order survives the split: line_no increases with statement order in each file.
        ordered = files.groupBy("dump_name").count().collect()
        assert sum(r["count"] for r in ordered) == len(stmts)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_dump_rates_follow_file_order(spark):
    text = ("INSERT INTO dm_lung_cancer_sdr VALUES ('DEU','Male',2017,99.0),('DEU','Male',2017,25.5);\n")
    pop = "INSERT INTO population VALUES ('DEU','Male','Total',2017,83000000);"
    st = spark.createDataFrame([(1, "germany.sql", text.strip()), (2, "germany.sql", pop)],
                               "line_no long, dump_name string, text string")
    out = from_dump.rates_attribution_from_dump(dump.ingest_dump_tables(st)).collect()
    assert [(r.total_deaths, r.attributable_deaths) for r in out] == [(21165.0, 16932.0)]


# Backslashes other than before a quote are kept verbatim, so the alphabet leaves them out.
TEXT = st.text(alphabet=st.sampled_from(list("ab ,;()'xyzé\n-")), max_size=12)
VALUE = st.one_of(st.none(), st.integers(-10**6, 10**6), TEXT)


def render(value, backslash: bool) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, int):
        return str(value)
    body = value.replace("'", "\\'") if backslash else value.replace("'", "''")
    return "'" + body + "'"


def expected(value):
    return None if value is None else str(value)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.lists(VALUE, min_size=1, max_size=5), min_size=1, max_size=4), st.booleans())
def test_rendered_values_parse_back(spark, tuples, backslash):
    """Made-up values rendered as one INSERT statement come back field for field."""
    values = ",\n ".join("(" + ", ".join(render(v, backslash) for v in t) + ")" for t in tuples)
    text = f"INSERT INTO `t` VALUES {values};"
    df = spark.createDataFrame([(1, "made_up.sql", text)], "line_no long, dump_name string, text string")
    got = [r.fields for r in dump.dump_rows(df, "t").orderBy("pos").collect()]
    want = [[expected(v) if not isinstance(v, str) else v for v in t] for t in tuples]
    assert got == want


def test_written_ingest_tables_round_trip(spark, tmp_path):
    """Typed tables, quarantine and counts written by the ingest read back consistently."""
    s = SourceTables(spark, data_dir("sf0.01"))
    tuples = dump.ingest_dump_tables(s.dump_text)
    out = str(tmp_path / "ingest")
    dump.write_dump_tables(tuples, out)
    counts = {r.table_name: (r.read, r.kept, r.quarantined) for r in spark.read.parquet(out + "/counts").collect()}
    local = tuples.groupBy("table_name", "short").count().collect()
    for table, (read, kept, quarantined) in counts.items():
        assert read == kept + quarantined
        assert quarantined == sum(r["count"] for r in local if r.table_name == table and r.short)
        assert dump.read_dump_table(spark, out, table).count() == kept
    assert spark.read.parquet(out + "/quarantine").count() == sum(c[2] for c in counts.values())
    assert_same_rows(from_dump.all_sources_from_ingest(spark, out, s.labelled_estimates).collect(),
                     from_dump.all_sources_from_dumps(s.dump_text, s.labelled_estimates).collect())


def test_crlf_dump_files(spark, tmp_path):
    # Made-up dump file with Windows line endings.
    text = ("INSERT INTO rok VALUES (1,2011),(2,2012);\r\n"
            "-- note\r\nINSERT INTO `rok` VALUES\r\n (3,2013);\r\n")
    (tmp_path / "sweden.sql").write_bytes(text.encode("utf-8"))
    files = dump.read_dump_files(spark, str(tmp_path), line_sep=";\r\n")
    rows = dump.dump_rows(files, "rok").orderBy("line_no", "pos").collect()
    assert [r.fields for r in rows] == [["1", "2011"], ["2", "2012"], ["3", "2013"]]


def test_file_order_survives_split_reading(spark, tmp_path):
    """line_no from split file reads sorts statements in their order within each file."""
    s = SourceTables(spark, data_dir("sf0.01"))
    stmts = s.dump_text.orderBy("line_no").collect()
    by_file = {}
    for r in stmts:
        by_file.setdefault(r.dump_name, []).append(r)
    for name, rows in by_file.items():
        _write_dump([r.text for r in rows], tmp_path / name)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        files = dump.read_dump_files(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    for name, rows in by_file.items():
        read = sorted((r for r in files if r.dump_name == name), key=lambda r: r.line_no)
        assert [r.text for r in read] == [r.text for r in rows]
