"""The command line catches the three tables up, then runs one more date."""

import datetime as dt

from histload.__main__ import main
from histload.jobs import common
from histload.operators import transactions as tx
from histload.plans.rewrites import applied_days
from histload.session import unique_name
from tests.conftest import assert_same_rows, data_dir, rows_of


def test_catch_up_then_run_date(spark):
    base = data_dir("sf0.001")
    names = [unique_name("cli_fact"), unique_name("cli_scd2"), f"dbt_snapshots.{unique_name('cli_snap')}"]
    flags = ["--feeds", base, "--fact-table", names[0], "--scd2-table", names[1], "--snapshot-table", names[2]]
    main(["catch-up", *flags, "--through", "2024-01-20"])
    assert applied_days(spark, names[2]) == {dt.date(2024, 1, 1), dt.date(2024, 1, 8), dt.date(2024, 1, 15)}
    main(["catch-up", *flags, "--through", "2024-02-05"])
    main(["run-date", *flags, "--date", "2024-02-06"])
    raw = common.transactions(spark, base)
    dates = common.calendar_dates(spark, base, up_to=dt.date(2024, 2, 6))
    assert_same_rows(rows_of(spark.table(names[0]).select(*tx.FACT_COLUMNS)), rows_of(tx.table_after(raw, dates)))
    assert max(applied_days(spark, names[2])) == dt.date(2024, 2, 5)
