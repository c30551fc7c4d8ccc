"""The scheduled refresh checks what the landed files leave in bronze."""

from pricemart import tables
from pricemart.plans import jobs, marts


def test_refresh_reports_on_the_ingested_files(spark, sf_small, tmp_path):
    found = {tuple(r) for r in jobs.refresh_marts(spark, sf_small).collect()}
    bronze = jobs.ingest_landed_files(spark, sf_small)
    built = marts.build_and_check_marts(spark, bronze, tables.read_states(spark, sf_small), str(tmp_path / "marts"))
    assert len(found) == 29 and found == {tuple(r) for r in built.report.collect()}
    assert built.published and marts.read_mart(spark, str(tmp_path / "marts"), "fact_price").count() > 0
