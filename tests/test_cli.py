"""The command line runs the scheduled jobs end to end."""

from marginkit.__main__ import main
from marginkit.plans import reports


def test_monthly_run_and_loads(spark, sf0001, tmp_out):
    assert main(["monthly-run", "--data", sf0001, "--out", f"{tmp_out}/run", "--first", "2026-05",
                 "--last", "2026-06"]) == 0
    periods = {r.period for r in reports.read_monthly_run(spark, f"{tmp_out}/run").collect()}
    assert periods == {"2026-05", "2026-06"}
    assert main(["month-report", "--data", sf0001, "--out", f"{tmp_out}/june", "--first-day", "2026-06-01",
                 "--last-day", "2026-06-30"]) == 0
    assert spark.read.parquet(f"{tmp_out}/june/IDR/2026-06-01_2026-06-30/summaries").where("is_total").count() == 4
    assert main(["load-deliveries", "--data", sf0001, "--out", f"{tmp_out}/dlv"]) == 0
    assert main(["load-ledger", "--data", sf0001, "--out", f"{tmp_out}/led"]) == 0
    assert main(["load-invoices", "--data", sf0001, "--out", f"{tmp_out}/inv"]) == 0
    assert spark.read.parquet(f"{tmp_out}/inv").count() == spark.read.parquet(f"{sf0001}/ap_invoices.parquet").count()
