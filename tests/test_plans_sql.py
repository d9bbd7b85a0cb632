"""Each ready-made job against the SQL statement of its result, on two data sets."""

import os

import pytest

from tablegrow.plans import basics, contracts, dictionary, requests
from tests.sql_compare import duckdb_over, same_result

PAIRS = [
    (module, name[: -len("_SQL")].lower())
    for module in (basics, contracts, dictionary, requests)
    for name in dir(module)
    if name.endswith("_SQL") and hasattr(module, name[: -len("_SQL")].lower())
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    return folder, duckdb_over(folder)


def test_every_job_has_a_statement():
    assert len(PAIRS) >= 45


@pytest.mark.parametrize("module,name", PAIRS, ids=[f"{m.__name__.rsplit('.', 1)[1]}.{n}" for m, n in PAIRS])
def test_job_matches_statement(spark, tables, module, name):
    folder, con = tables
    df = getattr(module, name)(spark, folder)
    ok, message = same_result(df, con, getattr(module, f"{name.upper()}_SQL"))
    assert ok, message
