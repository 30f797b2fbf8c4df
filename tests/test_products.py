import pytest

from larder.plans import products


@pytest.mark.parametrize("text, names", [
    ("milk (skimmed, dried), _sugar_ , salt", ["milk", "sugar", "salt"]),
    ("a (b (c, d), e), f", ["a", "f"]),
    ("a), b", ["a)", "b"]),
    ("a (b, c", ["a"]),
    ("(x), ,_,", []),
    ("", []),
    ("a," * 50_000 + "b", ["a"] * 50_000 + ["b"]),
])
def test_ingredient_names(text, names):
    assert products.ingredient_names(text) == names


def test_ingredients_count_each_product_once(spark):
    silver = spark.createDataFrame(
        [("salt, milk, salt", 2.0), ("milk (salt)", None), ("milk", 4.0), ("", 9.0)],
        "ingredients_text string, sugars_100g double")
    rows = {tuple(r) for r in products.usage_by_ingredient(silver).collect()}
    assert rows == {("salt", 1, 1, 2.0), ("milk", 3, 2, 3.0)}
