"""Summaries that sites share, protected release tables and crosswalk routing; all rows and counts are made up."""

from __future__ import annotations

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from cohortkit.operators import disclosure as dc
from cohortkit.operators import network as nw
from cohortkit.operators.codesets import UnknownCodeTypeError
from cohortkit.plans import network_requests as nr
from conftest import duck_for


def test_pooled_quartiles_are_close_to_the_exact_ones(spark, sf_mid):
    con = duck_for(sf_mid)
    values = {}
    for test, value, site in con.execute(
            "SELECT lab_loinc, result_num, site FROM (SELECT DISTINCT lab_result_cm_id, patid, lab_loinc, result_num FROM lab_result_cm) "
            "JOIN demographic USING (patid) WHERE lab_loinc IS NOT NULL AND result_num IS NOT NULL AND NOT isnan(result_num)").fetchall():
        values.setdefault(test, []).append((value, site))
    found = {r.lab_loinc: r for r in nr.pooled_lab_quartiles(spark, sf_mid).collect()}
    assert set(found) == set(values)
    for test, rows in values.items():
        r, ordered, n = found[test], sorted(v for v, _ in rows), len(rows)
        assert (r.n, r.n_sites) == (n, len({s for _, s in rows}))
        for p, q in ((0.25, r.q25), (0.5, r.median), (0.75, r.q75)):
            places = [k + 1 for k, v in enumerate(ordered) if v == q]
            assert places and min(abs(k - p * n) for k in places) <= max(1, 0.02 * n)


def test_large_summaries_keep_their_error_and_size(spark):
    rows = spark.range(300_000).select((F.col("id") % 7).cast("string").alias("site"), F.lit("t").alias("test"),
                                       F.pow(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1000.0, 2).alias("v"))
    summaries = nw.quantile_summaries(rows, "site", "test", "v")
    assert summaries.select(F.max(F.length("sketch"))).first()[0] < 40_000
    pooled = nw.pooled_quantiles(summaries, "site", "test", {"q25": 0.25, "median": 0.5, "q75": 0.75}).first()
    for p, q in ((0.25, pooled.q25), (0.5, pooled.median), (0.75, pooled.q75)):
        assert abs(rows.where(F.col("v") <= q).count() / 300_000 - p) < 0.02


def test_patient_overlap(spark):
    held = {"a": range(0, 60_000), "b": range(40_000, 90_000), "c": range(200_000, 200_050), "d": range(200_040, 200_060)}
    rows = spark.createDataFrame([(k, v.start, v.stop) for k, v in held.items()], "place string, low int, high int").select(
        "place", F.explode(F.sequence("low", F.col("high") - 1)).alias("patid")).withColumn("patid", F.col("patid").cast("string"))
    rows = rows.union(rows.where("place < 'c'")).union(spark.createDataFrame([(None, "1"), ("a", None)], "place string, patid string"))
    results = []
    for partitions in (3, 11):
        found = nw.patient_overlap(nw.patient_summaries(rows.repartition(partitions), "place", secret="s"), "place").collect()
        results.append(sorted(tuple(r) for r in found))
    assert results[0] == results[1] and len(results[0]) == 6
    for a, b, *estimates in results[0]:
        x, y = set(held[a]), set(held[b])
        exact = (len(x), len(y), len(x | y), len(x & y))
        assert a < b and all(e >= 0 and abs(e - w) <= max(2, 0.05 * exact[2]) for e, w in zip(estimates, exact))


def with_totals(inner):
    counts = {}
    for (row, column), n in inner.items():
        for cell in product((row, dc.TOTAL), (column, dc.TOTAL)):
            counts[cell] = counts.get(cell, 0) + n
    return {cell: n for cell, n in counts.items() if n}


def derivable(inner, hidden, limit, most):
    """Small counts with one value in all tables that a reader may think possible, by trying all of them."""
    true = with_totals(inner)
    fits = lambda cell, n: 1 <= n < limit if true[cell] < limit else n >= limit if cell in hidden else n == true[cell]
    cells, possible = [c for c in inner if inner[c]], {c: set() for c in true}
    for values in product(*[[n for n in range(1, most + 1) if fits(c, n)] for c in cells]):
        table = with_totals(dict(zip(cells, values)))
        if all(fits(c, n) for c, n in table.items()):
            for c, n in table.items():
                possible[c].add(n)
    return {c for c in true if true[c] < limit and len(possible[c]) < 2}


@pytest.mark.parametrize("seed", range(25))
def test_hidden_counts_protect_small_ones_and_none_is_needless(seed):
    rng, limit = random.Random(seed), 3
    inner = {cell: rng.choice([0, 1, 1, 2, 3, 4, 5]) for cell in product("ab", "xyz"[:rng.choice([2, 3])])}
    counts = with_totals(inner)
    hidden, everything = dc.counts_to_hide(counts, limit), {c for c, n in counts.items() if n >= limit}
    unavoidable = derivable(inner, everything, limit, 7)
    assert derivable(inner, hidden, limit, 7) == unavoidable
    assert all(derivable(inner, hidden - {cell}, limit, 7) > unavoidable for cell in hidden)


def test_release_tables_by_group(spark):
    cells = {("a", "x"): 40, ("a", "y"): 3, ("b", "x"): 25, ("b", "y"): 60, ("c", "y"): 12}
    rows = spark.createDataFrame([(g, r, c) for g in ("s1", "s2") for (r, c), n in cells.items() for _ in range(n)], "site string, r string, c string")
    found = {(x.site, x.r, x.c): (x.is_small, x.n_patients) for x in dc.protected_counts(rows, "r", "c", ["site"]).collect()}
    counts = with_totals(cells)
    assert set(found) == {(g, *cell) for g in ("s1", "s2") for cell in counts}
    assert found["s1", "a", "y"] == (True, 10)
    assert all(n in (None, counts[r, c]) and not small for (_, r, c), (small, n) in found.items() if (r, c) != ("a", "y"))
    assert any(n is None for _, n in found.values())


def test_protected_table_shows_or_hides_exact_counts(spark, sf_mid):
    rows = nr.protected_release_table(spark, sf_mid).collect()
    total = duck_for(sf_mid).execute("SELECT count(*) FROM demographic").fetchone()[0]
    assert {(r.race_label, r.hispanic_label): r.n_patients for r in rows}["Total", "Total"] in (None, total)
    assert all(r.n_patients == 10 if r.is_small else r.n_patients is None or r.n_patients >= 11 for r in rows)


def write_folder(spark, folder, crosswalk):
    files = {"dx": [("LOCAL", "*")], "shots": [("VXCX", "67")], "crosswalks": crosswalk}
    for name, rows in files.items():
        columns = "codetype string, table string, pcornet_vocab_type string" if name == "crosswalks" else "codetype string, code string"
        spark.createDataFrame(rows, columns).coalesce(1).write.option("header", "true").csv(f"{folder}/{name}.csv")
    return folder


def test_the_crosswalk_decides_where_codes_are_matched(spark, sf_small, tmp_path):
    con = duck_for(sf_small)
    for tag in ("09", "10"):
        folder = write_folder(spark, f"{tmp_path}/{tag}", [("LOCAL", "diagnosis", tag), ("VXCX", "immunization", "CX")])
        found = nr.feasibility_counts(spark, sf_small, folder).where("codeset = 'dx'").collect()
        want = con.execute(f"SELECT site, count(DISTINCT diagnosisid) FROM diagnosis JOIN demographic USING (patid) WHERE dx_type = '{tag}' GROUP BY 1").fetchall()
        assert {r.site: r.n_events for r in found if r.n_events} == dict(want)
    moved = write_folder(spark, f"{tmp_path}/moved", [("LOCAL", "procedures", "CH"), ("VXCX", "immunization", "CX")])
    assert {r.domain for r in nr.feasibility_counts(spark, sf_small, moved).collect()} == {"procedures", "immunization"}


def test_code_types_that_the_crosswalk_lacks_are_named(spark, sf_small, tmp_path):
    with pytest.raises(UnknownCodeTypeError, match="LOCAL, VXCX"):
        nr.feasibility_counts(spark, sf_small, write_folder(spark, f"{tmp_path}/none", [("DX10", "diagnosis", "10"), ("VXCX", "nowhere", "CX")]))
    with pytest.raises(ValueError, match="several routes in the crosswalk: LOCAL"):
        twice = [("LOCAL", "diagnosis", "10"), ("LOCAL", "diagnosis", "09"), ("VXCX", "immunization", "CX")]
        nr.feasibility_counts(spark, sf_small, write_folder(spark, f"{tmp_path}/twice", twice))
