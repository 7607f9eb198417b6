"""Pay reports from CSV files, and tables that are described by roles.  All records are made up for the tests."""

from __future__ import annotations

import random
import statistics

import pytest

from tarn.operators import table_roles as tr
from tarn.plans import table_models as tm
from tarn.session import run_path
from tests.compare import data_dir


@pytest.fixture(scope="module")
def shop(spark):
    """Sales that depend on size and colour; ``noise`` columns must not matter."""
    pick = random.Random(9)
    rows = []
    for k in range(600):
        size, colour = pick.randint(0, 9), pick.choice(["red", "blue", None])
        sold = int(size > 4) if colour != "blue" else 0
        rows.append((f"item {k // 2}", str(size), colour, pick.choice(["1", "x"]), str(sold) if k % 50 else "n/a"))
    return spark.createDataFrame(rows, "item string, size string, `main.colour` string, noise string, sold string")


SHOP = {"item": "id", "size": "numeric", "main.colour": "categorical", "noise": "skip", "sold": "label"}


def test_another_table_needs_only_its_roles(spark, shop, tmp_path):
    (tmp_path / "roles").write_text("".join(f"{c},{r}\n" for c, r in SHOP.items()))
    roles = tr.read_roles(spark, str(tmp_path / "roles"))
    assert roles == SHOP
    found = tm.classify_rows(shop, roles, run_path(spark, "shop_test")).collect()
    train = {r["row"]["item"] for r in tr.labelled_table(shop, roles).where("part = 'train'").collect()}
    assert found and not train & {r["row"]["item"] for r in found}
    assert all(r["prediction"] == r["label"] == float(r["row"]["sold"]) for r in found)
    turned = shop.select(*[f"`{c}`" for c in reversed(shop.columns)])
    other = tm.classify_rows(turned, roles, run_path(spark, "shop_test")).collect()
    assert sorted((r["row"]["item"], r["prediction"]) for r in other) == sorted((r["row"]["item"], r["prediction"]) for r in found)


@pytest.mark.parametrize("roles", [{"a": "id"}, {"a": "id", "b": "label", "c": "label"}, {"a": "id", "b": "label", "c": "text"}])
def test_wrong_role_lists_are_refused(roles):
    with pytest.raises(ValueError):
        tr.checked_roles(roles)


def test_batters_with_home_runs(spark):
    rows = tm.classify_table(spark, data_dir("sf0.01")).collect()
    positive = sum(r["label"] for r in rows) / len(rows)
    assert sum(r["label"] == r["prediction"] for r in rows) / len(rows) > max(positive, 1 - positive)
