"""Report jobs: the order of stages, recorded results and the quarantine."""

from tillroll.operators import cleaning
from tillroll.plans import jobs, reports


def test_stages_run_one_after_another(spark):
    built = []

    def section(name, rows):
        return name, lambda: built.append(name) or spark.range(rows)

    stages = [lambda: [section("a", 3), section("b", 0)], lambda: built.append("|") or [section("c", 2)]]
    summary = reports.write_stages(spark, "stage_test", stages).collect()
    assert [(r["section"], r["n_rows"]) for r in summary] == [("a", 3), ("b", 0), ("c", 2)]
    assert sorted(built[:2]) == ["a", "b"] and built[2:] == ["|", "c"]
    assert len({r["run_id"] for r in summary}) == 1


def test_recorded_term_cloud_is_that_of_the_run(spark, sf0001):
    expected = jobs.description_term_cloud_job(spark, sf0001).collect()
    for _ in range(2):
        assert sorted(jobs.recorded_term_cloud_job(spark, sf0001).collect()) == sorted(expected)


def test_counts_from_removed_lines_alone(spark):
    rows = [("kept",)] * 4 + [("duplicate",)] * 3 + [("null_customer",)]
    audited = spark.createDataFrame(rows, "reason string")
    expected = {"null_customer": 1, "duplicate": 3, "excluded_code": 0, "kept": 4}
    assert dict(cleaning.audit_counts(audited).collect()) == expected
    assert dict(cleaning.audit_counts(audited.filter("reason <> 'kept'"), 8).collect()) == expected
