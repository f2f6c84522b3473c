"""Jobs without expected-result SQL, checked against brute-force versions and exact counts."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from riskatlas import jobs, rules
from riskatlas.plans import attribution as A
from riskatlas.plans import from_dump, quality
from riskatlas.plans import warehouse as W
from riskatlas.sources import dump
from riskatlas.sources.tables import SourceTables

from conftest import assert_same_rows, data_dir

HEAD = re.compile(r"\s*insert\s+into\s+(?:`?public`?\.)?`?([a-z0-9_]+)`?\s*(?:\([^)]*\))?\s*values(.*)$",
                  re.I | re.S)


def _finish(chars, quoted):
    text = "".join(chars)
    if quoted:
        return text
    text = text.strip()
    return None if text.upper() == "NULL" else text


def parse_statement(text):
    """A plain character-loop parser of one INSERT statement: (table, [fields, ...])."""
    text = text.replace("�", "")
    lines = text.split("\n")
    while lines and lines[0].strip().startswith("--"):
        lines.pop(0)
    m = HEAD.match("\n".join(lines))
    if not m:
        return None, []
    rest, tuples, i = m.group(2), [], 0
    while i < len(rest):
        if rest[i] != "(":
            if rest[i] == "'":          # skip stray quoted text between tuples
                i += 1
                while i < len(rest) and rest[i] != "'":
                    i += 2 if rest[i] == "\\" else 1
            i += 1
            continue
        i += 1
        fields, cur, quoted, in_q, after_q = [], [], False, False, False
        while i < len(rest):
            c = rest[i]
            if in_q:
                if c == "\\" and i + 1 < len(rest):
                    cur.append("'" if rest[i + 1] == "'" else c + rest[i + 1])
                    i += 2
                elif c == "'" and rest[i + 1:i + 2] == "'":
                    cur.append("'")
                    i += 2
                elif c == "'":
                    in_q, after_q = False, True
                    i += 1
                else:
                    cur.append(c)
                    i += 1
            elif c == "'" and not "".join(cur).strip() and not after_q:
                in_q, quoted, cur = True, True, []
                i += 1
            elif c == ",":
                fields.append(_finish(cur, quoted))
                cur, quoted, after_q = [], False, False
                i += 1
            elif c == ")":
                fields.append(_finish(cur, quoted))
                i += 1
                break
            else:
                if not after_q:
                    cur.append(c)
                i += 1
        tuples.append(fields)
    return m.group(1).lower(), tuples


def test_ingest_matches_a_character_parser(spark):
    for folder in ("sf0.01", "odd"):
        statements = SourceTables(spark, data_dir(folder)).dump_text
        expected = []
        for r in statements.collect():
            table, tuples = parse_statement(r.text)
            if table in rules.DUMP_TABLE_WIDTHS:
                for pos, fields in enumerate(tuples, start=1):
                    expected.append((table, r.dump_name, r.line_no, pos, fields,
                                     len(fields) < rules.DUMP_TABLE_WIDTHS[table]))
        got = dump.ingest_dump_tables(statements).collect()
        assert_same_rows(got, expected)


def test_empty_unquoted_fields_are_kept(spark):
    st = spark.createDataFrame([(1, "x.sql", "INSERT INTO t VALUES (1,,'',NULL, 2 );")],
                               "line_no long, dump_name string, text string")
    assert dump.dump_rows(st, "t").first().fields == ["1", "", "", None, "2"]


def test_dump_attributions_equal_table_attributions_on_the_same_rows(spark):
    """Binding parsed tuples to tables and running the table jobs gives the dump jobs' result."""
    statements = SourceTables(spark, data_dir("sf0.01")).dump_text
    tuples = dump.ingest_dump_tables(statements)
    cause = dump.bind_columns(tuples, "fact_disease", dump.FACT_DISEASE_FIELDS)
    risk = dump.bind_columns(tuples, "fact_disease_risk", dump.FACT_DISEASE_RISK_FIELDS)
    assert_same_rows(from_dump.coded_attribution_from_dump(tuples).collect(),
                     A.to_canonical(A.cause_rollup(A.coded_cause_join(cause, risk)), "USA").collect())


def test_approx_cells_within_five_percent(spark):
    risk = SourceTables(spark, data_dir("sf0.01")).risk_deaths
    approx = {r.cause_id: (r.cells, r.rows) for r in quality.approx_cells_per_cause(risk).collect()}
    exact = risk.groupBy("cause_id").agg(
        F.count_distinct(F.struct("risk_id", "sex_id", "age_id", "year")).alias("cells"),
        F.count(F.lit(1)).alias("rows")).collect()
    assert len(approx) == len(exact)
    for r in exact:
        cells, rows = approx[r.cause_id]
        assert rows == r.rows
        assert abs(cells - r.cells) <= 0.05 * r.cells


def test_approx_quantiles_rank_within_one_percent(spark):
    rates = SourceTables(spark, data_dir("sf0.01")).death_rates
    got = {r.table_name: r for r in quality.approx_rate_quantiles(rates).collect()}
    by_table = {}
    for r in rates.select("table_name", "rate").collect():
        if r.rate is not None:
            by_table.setdefault(r.table_name, []).append(r.rate)
    for table, values in by_table.items():
        values.sort()
        n = len(values)
        assert got[table].n == n
        for q, v in ((0.5, got[table].median), (0.9, got[table].p90)):
            ranks = [i for i, x in enumerate(values, start=1) if x == v]
            assert ranks, f"{v} is not a rate of {table}"
            assert min(abs(rank - q * n) for rank in ranks) <= 0.01 * n + 1


def test_fact_sink_writes_only_non_empty_pairs(spark, tmp_path):
    rows = spark.createDataFrame([("smoking_lung_cancer", "USA", "M", "ALL", 2017, 1.0, 1.0)],
                                 "pair string, country_code string, sex_code string, age_group_code string, "
                                 "year int, total_deaths double, attributable_deaths double")
    release = W.build_warehouse(spark, rows, str(tmp_path / "wh"))
    assert W.fact_sink(release.fact_table("smoking_lung_cancer"), str(tmp_path / "out1")) == 1
    assert spark.read.parquet(str(tmp_path / "out1")).columns == [
        "fact_id", "country_id", "sex_id", "age_group_id", "year_id", "lung_cancer_deaths",
        "attributable_deaths"]
    assert W.fact_sink(release.fact_table("alcohol_cirrhosis"), str(tmp_path / "out2")) == 0
    assert not (tmp_path / "out2").exists()


def test_source_consistency_lines_up_both_paths(spark):
    schema = ("pair string, country_code string, sex_code string, age_group_code string, year int, "
              "total_deaths double, attributable_deaths double")
    tables = spark.createDataFrame([("smoking_lung_cancer", "USA", "M", "0-14", 2017, 5.0, 1.0),
                                    ("smoking_lung_cancer", "USA", "F", "0-14", 2017, 3.0, 1.0)], schema)
    dumps = spark.createDataFrame([("smoking_lung_cancer", "USA", "M", "0-14", 2017, 5.0, 1.0),
                                   ("smoking_lung_cancer", "DEU", "F", "ALL", 2017, 2.0, 1.0)], schema)
    out = {(r.country_code, r.sex_code): (r.table_total, r.dump_total, r.total_difference)
           for r in quality.source_consistency(tables, dumps).collect()}
    assert out == {("USA", "M"): (5.0, 5.0, 0.0), ("USA", "F"): (3.0, None, -3.0),
                   ("DEU", "F"): (None, 2.0, 2.0)}


def test_added_jobs_run(spark):
    folder = data_dir("odd")
    contrib = jobs.cause_contribution(spark, folder).collect()
    for pair in {r.pair for r in contrib}:
        for year in {r.year for r in contrib if r.pair == pair}:
            shares = [r.total_share for r in contrib if r.pair == pair and r.year == year
                      and r.total_share is not None]
            assert not shares or abs(sum(shares) - 1.0) < 1e-9
    assert jobs.source_consistency(spark, folder).count() > 0


def test_dump_vs_table_rows_counts_match_brute_force(spark):
    folder = data_dir("sf0.01")
    got = {(r.dump_table, r.year): (r.dump_rows, r.table_rows)
           for r in jobs.dump_vs_table_rows(spark, folder).collect()}
    src = SourceTables(spark, folder)
    years = {r.year_id: r.year for r in src.year_codes.orderBy("line_no").collect()}
    year_fields = {"population": 4, "lm_tobaco": 4, "fact_disease": 7, "fact_disease_risk": 8, "rok": 2,
                   **{t: 3 for t in rules.RATE_TABLES}}
    code_fields = {"disease_data": 2, "faktor_data": 2}
    dump_counts = {}
    for r in src.dump_text.collect():
        table, tuples = parse_statement(r.text)
        if table in quality.DUMP_TABLE_COUNTERPARTS:
            for fields in tuples:
                if len(fields) >= rules.DUMP_TABLE_WIDTHS[table]:
                    year = (years.get(int(fields[code_fields[table] - 1])) if table in code_fields
                            else int(fields[year_fields[table] - 1]))
                    dump_counts[table, year] = dump_counts.get((table, year), 0) + 1
    table_counts = {}
    for name, (table, table_name) in quality.DUMP_TABLE_COUNTERPARTS.items():
        for r in src.table(table).collect():
            if table_name is None or r.table_name == table_name:
                year = r.year if "year" in r else years.get(r.year_id)
                table_counts[name, year] = table_counts.get((name, year), 0) + 1
    keys = set(dump_counts) | set(table_counts)
    assert got == {k: (dump_counts.get(k), table_counts.get(k)) for k in keys}


def test_cause_coverage_matches_brute_force(spark):
    src = SourceTables(spark, data_dir("odd"))
    got = {(r.pair, r.country_code, r.year): r for r in quality.cause_coverage(src).collect()}
    assert len(got) == 4 * 10 + 12 * 11
    for r in got.values():
        assert sorted(set(r.present_codes) | set(r.missing_codes)) == sorted(r.expected_codes)
    usa = {}
    for r in src.risk_deaths.collect():
        if (r.measure_id, r.metric_id) != ("1", "1") or r.year is None or not 2014 <= r.year <= 2023:
            continue
        if r.sex_id not in rules.CODED_SEX or r.age_id not in rules.CODED_AGE:
            continue
        for pair, (risk, causes) in rules.CODED_PAIRS.items():
            if r.risk_id == risk and r.cause_id in causes:
                usa.setdefault((pair, r.year), set()).add(r.cause_id)
    for (pair, country, year), r in got.items():
        if country == "USA":
            assert r.present_codes == sorted(usa.get((pair, year), set()))
    years = {}
    for r in sorted(src.year_codes.collect(), key=lambda r: r.line_no):
        years[r.year_id] = r.year
    swe = {}
    for r in src.registry_deaths.collect():
        if r.gender_id in (1, 2) and r.death_cases is not None and r.death_cases > 0 \
                and r.disease_id in rules.REGISTRY_DISEASES and r.year_id in years:
            pair = rules.REGISTRY_DISEASES[r.disease_id][0]
            swe.setdefault((pair, years[r.year_id]), set()).add(str(r.disease_id))
    for (pair, country, year), r in got.items():
        if country == "SWE":
            assert r.present_codes == sorted(swe.get((pair, year), set()))
