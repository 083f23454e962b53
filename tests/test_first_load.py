"""The warehouse set up from exports, run again, and refused where other tables are in the way."""

import pytest
from profitlake import jobs
from profitlake.plans import first_load, views


def test_other_tables_stop_the_first_load(spark, tiny, tmp_path, catalog):
    views.register_tables(spark, tiny, str(tmp_path / "catalog"))
    with pytest.raises(views.OtherTable):
        jobs.warehouse_first_load(spark, tiny, str(tmp_path / "warehouse"))
    assert not (tmp_path / "warehouse").exists()
