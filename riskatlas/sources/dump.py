"""Distributed ingest of SQL dump statements.

A dump arrives as ``INSERT ... VALUES`` statements, one per row of the
statement table (``line_no, dump_name, text``), or as raw ``.sql`` files
(see :func:`read_dump_files`).  Ingest is three column-expression stages,
each running inside one whole-stage-codegen span per task, with no shuffle:

1. target: the table named after ``INSERT INTO`` (backticks and a
   ``public.`` prefix removed, any case; comment lines before it ignored);
2. tuples: every ``( ... )`` of the ``VALUES`` list, found by a quote-aware
   regular expression and exploded with its 1-based position;
3. fields: commas outside quotes split a tuple; quoted fields lose their
   quotes, ``''`` and ``\\'`` read as one quote, bare ``NULL`` is NULL while
   ``'NULL'`` and ``''`` stay text.

Java's regex engine runs the possessive patterns below in linear time, so a
statement of any length is parsed in one pass.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskatlas import rules
from riskatlas.functions.codes import number_or_null, strip
from riskatlas.session import checkpoint_root, path_exists, remove_own_folder, run_jobs

log = logging.getLogger("riskatlas.ingest")

REPLACEMENT_CHAR = "\ufffd"

# Leading comments of either kind, INSERT INTO, optional public. and backticks, the name,
# an optional column list, then VALUES and the rest of the statement.
STATEMENT_PATTERN = (
    r"(?is)^(?:\s*(?:--[^\n]*(?:\n|$)|/\*.*?\*/))*+\s*insert\s+into\s+(?:`?public`?\.)?`?([a-z0-9_]+)`?"
    r"\s*(?:\([^)]*\))?\s*values(.*)$"
)
# One VALUES tuple: quoted strings (with '' and backslash escapes) or any text
# without brackets or quotes, between a bracket pair.
TUPLE_PATTERN = r"\(((?:'(?:[^'\\]++|\\.|'')*+'|[^()']++)*+)\)"
# One field, anchored at the tuple start or at a comma: a quoted string, or an
# unquoted run (possibly empty) up to the next comma.
FIELD_PATTERN = r"(?:^|,)\s*+('(?:[^'\\]++|\\.|'')*+'|[^,]*+)"


def lenient_text(text: Column) -> Column:
    """Delete every U+FFFD (a byte the source could not decode)."""
    return F.translate(text, REPLACEMENT_CHAR, "")


def lenient_text_scan(statements: DataFrame) -> DataFrame:
    """Statement rows with U+FFFD removed from their text, all else unchanged."""
    return statements.select("line_no", lenient_text(F.col("text")).alias("text"))


def statement_target(text: Column) -> Column:
    """The lower-cased table name a statement inserts into, or empty text."""
    return F.lower(F.regexp_extract(text, STATEMENT_PATTERN, 1))


def with_target(statements: DataFrame) -> DataFrame:
    """Add ``table_name`` (lower case) to cleaned statements; non-INSERT text gets ''."""
    clean = statements.withColumn("text", lenient_text(F.col("text")))
    return clean.withColumn("table_name", statement_target(F.col("text")))


def dump_scan(statements: DataFrame, table: str = "fact_disease") -> DataFrame:
    """The statements that insert into ``table`` exactly (any case), text unchanged."""
    target = statement_target(lenient_text(F.col("text")))
    return (statements.filter(target == table.lower())
            .select("line_no", "dump_name", "text"))


def _clean_field(f: Column) -> Column:
    value = strip(f)
    quoted = value.startswith("'") & value.endswith("'") & (F.length(value) >= 2)
    inner = value.substr(F.lit(2), F.length(value) - 2)
    # One left-to-right pass, so an escaped quote next to another quote is read once.
    unescaped = F.regexp_replace(inner, r"\\'|''", "'")
    return (F.when(quoted, unescaped)
            .when(F.upper(value) == "NULL", F.lit(None).cast("string"))
            .otherwise(value))


def explode_tuples(statements: DataFrame) -> DataFrame:
    """One row per VALUES tuple: ``pos`` (1-based) and ``fields`` (text or NULL).

    Input rows need ``text`` already cleaned and a ``table_name`` column.
    """
    body = F.regexp_extract(F.col("text"), STATEMENT_PATTERN, 2)
    tuples = F.regexp_extract_all(body, F.lit(TUPLE_PATTERN), 1)
    exploded = statements.select(
        "table_name", "dump_name", "line_no",
        F.posexplode(tuples).alias("pos0", "tuple_text"))
    fields = F.transform(F.regexp_extract_all(F.col("tuple_text"), F.lit(FIELD_PATTERN), 1),
                         _clean_field)
    return exploded.select("table_name", "dump_name", "line_no",
                           (F.col("pos0") + 1).cast("int").alias("pos"),
                           fields.alias("fields"))


def dump_rows(statements: DataFrame, table: str = "disease_data") -> DataFrame:
    """One row per tuple of the statements inserting into ``table``."""
    targeted = with_target(statements).filter(F.col("table_name") == table.lower())
    return explode_tuples(targeted).select("line_no", "pos", "fields")


def ingest_dump_tables(statements: DataFrame,
                       widths: Mapping[str, int] = rules.DUMP_TABLE_WIDTHS) -> DataFrame:
    """Tuples of every known table, with ``short`` set when below its minimum width."""
    known = [t.lower() for t in widths]
    targeted = with_target(statements).filter(F.col("table_name").isin(known))
    width = F.element_at(F.create_map(*[x for t, n in widths.items()
                                        for x in (F.lit(t.lower()), F.lit(n))]),
                         F.col("table_name"))
    return (explode_tuples(targeted)
            .withColumn("short", F.size("fields") < width)
            .select("table_name", "dump_name", "line_no", "pos", "fields", "short"))


def arity_filter(tuples: DataFrame, min_width: int) -> DataFrame:
    """Tuples with at least ``min_width`` fields; shorter ones drop silently."""
    return tuples.filter(F.size("fields") >= min_width)


def ingest_counts(tuples: DataFrame) -> DataFrame:
    """Tuples read, kept and quarantined (short) per table."""
    return tuples.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("read"),
        F.sum((~F.col("short")).cast("long")).alias("kept"),
        F.sum(F.col("short").cast("long")).alias("quarantined"))


# --- Binding tuples to source columns ----------------------------------------------------

def _field(n: int) -> Column:
    # get() yields NULL past the end instead of failing: the optimizer may
    # evaluate inferred predicates on a field before the short-tuple filter.
    return F.get(F.col("fields"), n - 1)


def bind_columns(tuples: DataFrame, table: str, columns: Sequence[tuple[str, int, str]],
                 keep: Sequence[str] = ("line_no", "pos")) -> DataFrame:
    """Project one table's full-width tuples to named, typed columns.

    ``columns`` lists ``(name, field_number, kind)`` with kind ``text``
    (unchanged), ``int`` (ANSI cast: a field that is not a whole number
    fails the job) or ``measure`` (NULL, the text NULL and '' are NULL).
    """
    rows = tuples.filter((F.col("table_name") == table.lower()) & ~F.col("short"))
    exprs = [F.col(k) for k in keep]
    for name, n, kind in columns:
        f = _field(n)
        if kind == "int":
            f = f.cast("int")
        elif kind == "measure":
            f = number_or_null(f)
        exprs.append(f.alias(name))
    return rows.select(*exprs)


FACT_DISEASE_FIELDS = (("id", 1, "text"), ("measure_id", 2, "text"), ("sex_id", 3, "text"),
                       ("age_id", 4, "text"), ("cause_id", 5, "text"), ("metric_id", 6, "text"),
                       ("year", 7, "int"), ("value", 8, "measure"), ("upper", 9, "measure"),
                       ("lower", 10, "measure"), ("unit", 11, "text"))
FACT_DISEASE_RISK_FIELDS = (("id", 1, "text"), ("measure_id", 2, "text"), ("sex_id", 3, "text"),
                            ("age_id", 4, "text"), ("cause_id", 5, "text"), ("risk_id", 6, "text"),
                            ("metric_id", 7, "text"), ("year", 8, "int"),
                            ("value", 9, "measure"), ("upper", 10, "measure"),
                            ("lower", 11, "measure"), ("unit", 12, "text"))
POPULATION_FIELDS = (("country", 1, "text"), ("sex", 2, "text"), ("age_group", 3, "text"),
                     ("year", 4, "int"), ("value", 5, "measure"))
RATE_FIELDS = (("country", 1, "text"), ("sex", 2, "text"), ("year", 3, "int"),
               ("rate", 4, "measure"))
DISEASE_DATA_FIELDS = (("id", 1, "text"), ("year_id", 2, "text"), ("disease_id", 3, "text"),
                       ("region_id", 4, "text"), ("gender_id", 5, "text"),
                       ("total_cases", 6, "measure"), ("death_cases", 7, "measure"))
FAKTOR_DATA_FIELDS = (("country_region", 1, "text"), ("year_id", 2, "text"),
                      ("gender_id", 3, "text"), ("faktor_id", 4, "text"), ("hfa_code", 5, "text"),
                      ("name", 6, "text"), ("value_pct", 7, "measure"))
ROK_FIELDS = (("year_id", 1, "text"), ("year", 2, "int"))
EXPOSURE_FIELDS = POPULATION_FIELDS

TABLE_FIELDS = {
    "fact_disease": FACT_DISEASE_FIELDS,
    "fact_disease_risk": FACT_DISEASE_RISK_FIELDS,
    "population": POPULATION_FIELDS,
    "disease_data": DISEASE_DATA_FIELDS,
    "faktor_data": FAKTOR_DATA_FIELDS,
    "rok": ROK_FIELDS,
    "lm_tobaco": EXPOSURE_FIELDS,
    **{t: RATE_FIELDS for t in rules.RATE_TABLES},
}


def bind_rate_tables(tuples: DataFrame, tables: Sequence[str] = tuple(rules.RATE_TABLES)) -> DataFrame:
    """All rate tables' tuples with their ``table_name``, shaped like ``death_rates``."""
    rows = tuples.filter(F.col("table_name").isin([t.lower() for t in tables]) & ~F.col("short"))
    return rows.select("line_no", "pos", "table_name",
                       _field(1).alias("country"), _field(2).alias("sex"),
                       _field(3).cast("int").alias("year"), number_or_null(_field(4)).alias("rate"))


def write_tuples(tuples: DataFrame, out_dir: str) -> None:
    """Write the parsed tuples, partitioned by table, to ``out_dir/_tuples`` and their counts to ``out_dir/counts``."""
    spark = tuples.sparkSession
    tuples.write.mode("errorifexists").partitionBy("table_name").parquet(f"{out_dir}/_tuples")
    ingest_counts(read_ingested_tuples(spark, out_dir)).coalesce(1).write.mode("errorifexists").parquet(
        f"{out_dir}/counts")
    for row in spark.read.parquet(f"{out_dir}/counts").collect():   # one row per table
        log.info("ingest %s: read %d, kept %d, quarantined %d",
                 row.table_name, row.read, row.kept, row.quarantined)


def write_dump_tables(tuples: DataFrame, out_dir: str) -> None:
    """Write one typed table per known source table, the quarantine and the counts.

    The statements are parsed once, by :func:`write_tuples`; each
    ``out_dir/<table>`` is then bound by position and cast from its tuples
    (ANSI casts fail the job on a bad year), and ``out_dir/quarantine`` keeps
    short tuples with their ``line_no`` and ``pos``.
    """
    spark = tuples.sparkSession
    write_tuples(tuples, out_dir)
    write_typed_tables(spark, out_dir)


def write_typed_tables(spark: SparkSession, out_dir: str) -> None:
    """The typed tables and the quarantine of an ingest, from its tuples; those written whole stay.

    A write that fails leaves no folder behind, and one that was stopped is not
    taken for a finished one, so the next call writes the table.
    """
    short = read_ingested_tuples(spark, out_dir).filter(F.col("short")).drop("short")
    outputs = {"quarantine": short, **{t: read_dump_table(spark, out_dir, t) for t in TABLE_FIELDS}}

    def write(name: str, table: DataFrame) -> None:
        folder = f"{out_dir}/{name}"
        if path_exists(spark, f"{folder}/_SUCCESS"):
            return
        new = not path_exists(spark, folder)
        try:
            table.write.mode("append").parquet(folder)
        except Exception:
            if new:
                remove_own_folder(spark, folder)
            raise

    run_jobs([lambda name=name, table=table: write(name, table) for name, table in outputs.items()])


def read_ingested_tuples(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every parsed tuple written by :func:`write_dump_tables`, short ones flagged."""
    schema = T.StructType([
        T.StructField("dump_name", T.StringType()), T.StructField("line_no", T.LongType()),
        T.StructField("pos", T.IntegerType()), T.StructField("fields", T.ArrayType(T.StringType())),
        T.StructField("short", T.BooleanType()), T.StructField("table_name", T.StringType())])
    tuples = spark.read.schema(schema).parquet(f"{out_dir}/_tuples")
    return tuples.select("table_name", "dump_name", "line_no", "pos", "fields", "short")


def read_dump_table(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """One table of an ingest, bound by position and cast when it is read.

    A field that can't be cast fails only the jobs that use its table.
    """
    return bind_columns(read_ingested_tuples(spark, out_dir), table, TABLE_FIELDS[table])


def read_rate_tables(spark: SparkSession, out_dir: str,
                     tables: Sequence[str] = tuple(rules.RATE_TABLES)) -> DataFrame:
    """The written rate tables as one table with ``table_name``, like ``death_rates``."""
    out = None
    for table in tables:
        df = read_dump_table(spark, out_dir, table).withColumn("table_name", F.lit(table))
        out = df if out is None else out.unionByName(df)
    return out


# What a record holds besides complete quoted strings and comments decides whether a quote is open at its end.
_COMPLETE = r"(?s)'(?:[^'\\]++|\\.|'')*+'|--[^\n]*+|/\*.*?\*/"
_REST_OF_QUOTE = r"(?s)^(?:[^'\\]++|\\(?:.|$)|'')*+'"
# One statement: everything up to a semicolon outside quotes and comments.
_STATEMENT = r"(?s)(?:'(?:[^'\\]++|\\.|'')*+'|--[^\n]*+|/\*.*?\*/|[^;'/-]++|[/-])++"
_DUMP_FILE = r"([^/]+\.sql)(?:/[^/]*)?$"
MOST_SENT = 100_000  # record numbers in a broadcast; more are joined by a shuffle


def _records(spark: SparkSession, paths: list[str], line_sep: str) -> DataFrame:
    """(dump_name, line_no, text) between two ``line_sep``, numbered without gaps in the order of files and places."""
    df = spark.read.option("lineSep", line_sep).text(paths)
    mono = F.monotonically_increasing_id()
    records = df.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        (mono - F.shiftleft(F.spark_partition_id().cast("long"), 33)).alias("place"),
        F.make_valid_utf8("value").alias("text"))
    before = Window.orderBy("file", "start").rowsBetween(Window.unboundedPreceding, -1)
    splits = records.groupBy("file", "start").agg(
        F.min("place").alias("first"), (F.max("place") - F.min("place") + 1).alias("room")).select(
        "file", "start", (F.coalesce(F.sum("room").over(before), F.lit(0)) - F.col("first")).alias("before"))
    name = F.regexp_extract("file", _DUMP_FILE, 1)
    # One row per split of a file (128 MB by default), so about 80 MB for 100 TB of dumps.
    return records.join(F.broadcast(splits), ["file", "start"]).select(
        F.when(name != "", name).otherwise(F.element_at(F.split("file", "/"), -1)).alias("dump_name"),
        (F.col("before") + F.col("place")).alias("line_no"), "text")


def _cut_statements(records: DataFrame) -> DataFrame:
    """(line_no, statement): the records of statements that hold the separator inside quotes, with their first record.

    What a record does to an open quote depends on no other record: nothing (as
    most do), turn it round, or leave it open or closed whatever it was.  Only the
    records that do something are put in order, each as three numbers; running
    windows over them tell after which records a quote is open.
    """
    text = F.col("text")
    opens = F.regexp_replace(text, _COMPLETE, "").contains("'")
    closed = F.regexp_replace(text, _REST_OF_QUOTE, "")
    stays = ~text.rlike(_REST_OF_QUOTE) | F.regexp_replace(closed, _COMPLETE, "").contains("'")
    turns = records.where(text.contains("'")).select("dump_name", "line_no", opens.alias("opens"), stays.alias("stays"))
    in_order = Window.partitionBy("dump_name").orderBy("line_no")
    turns = turns.where("opens OR NOT stays").withColumn(
        "turned", F.sum((F.col("opens") & ~F.col("stays")).cast("int")).over(in_order))
    fixed = F.last(F.when(F.col("opens") == F.col("stays"), F.struct("opens", "turned")), True).over(in_order)
    turned = F.col("turned") - F.coalesce("fixed.turned", F.lit(0)) + F.coalesce(F.col("fixed.opens").cast("int"), F.lit(0))
    states = turns.withColumn("fixed", fixed).select("dump_name", "line_no", (turned % 2 == 1).alias("open"))
    changes = states.withColumn("was_open", F.lag("open", 1, False).over(in_order)).where("open <> was_open")
    unclosed = F.raise_error(F.concat(F.lit("a quoted text never ends in "), "dump_name")).cast("long")
    ends = changes.withColumn("end", F.lead("line_no").over(in_order)).where("open").select(
        F.col("line_no").alias("statement"), F.coalesce("end", unclosed).alias("end"))
    return ends.select(F.explode(F.sequence("statement", "end")).alias("line_no"), "statement")


def read_dump_files(spark: SparkSession, paths: str | Sequence[str],
                    line_sep: str = ";\n") -> DataFrame:
    """Read raw ``.sql`` dump files as statement rows, split across tasks.

    Files are cut at every ``line_sep`` (use ``";\\r\\n"`` for CRLF dumps), so one
    large file is read by many tasks; statements with that text inside quotes are
    put together again, and several statements on one line are told apart.  A
    dump may be one file or a folder ``<name>.sql`` of parts in order of name.
    ``line_no`` follows the order of files and statements, with gaps but never
    twice.  Bad UTF-8 bytes become U+FFFD and are deleted by the ingest, as for
    the statement table.  A quote that never closes fails, naming the dump.  A
    block comment that goes over several lines may hold no quote.
    """
    records = _records(spark, [paths] if isinstance(paths, str) else list(paths), line_sep)
    checkpoint_root(spark)
    cut = _cut_statements(records).checkpoint()
    n_cut = cut.count()
    if n_cut:
        marked = records.join(F.broadcast(cut) if n_cut <= MOST_SENT else cut, "line_no", "left")
        parts = F.array_sort(F.collect_list(F.struct("line_no", "text")))
        joined = marked.where("statement IS NOT NULL").groupBy("dump_name", "statement").agg(parts.alias("parts")).select(
            "dump_name", F.col("statement").alias("line_no"), F.array_join(F.col("parts.text"), line_sep).alias("text"))
        records = marked.where("statement IS NULL").select("dump_name", "line_no", "text").unionByName(joined)
    several = F.when(F.col("text").contains(";"), F.regexp_extract_all("text", F.lit(_STATEMENT), 0)).otherwise(F.array("text"))
    statements = records.select("dump_name", "line_no", F.posexplode(several).alias("pos", "text"))
    return statements.where(F.col("text").rlike(r"\S")).select(
        "dump_name", (F.shiftleft("line_no", 20) + F.col("pos")).alias("line_no"), F.concat("text", F.lit(";")).alias("text"))
