"""Every query with DuckDB reference SQL gives the same rows as its Spark job."""

import os

import pytest

from starmart import jobs
from starmart.oracle import ORACLE_SQL
from tests.helpers import canon, duck

# The smallest scale, and the copy with NULLs, repeated rows and repeated keys when it is present.
DATASETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("dataset", DATASETS)
def test_query_matches_reference_sql(spark, name, dataset):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"{dataset} tables not present")
    df = getattr(jobs, name)(spark, tables_dir)
    rel = duck(tables_dir, ORACLE_SQL[name])
    assert df.columns == rel.columns
    assert canon(df.collect()) == canon(rel.fetchall())
