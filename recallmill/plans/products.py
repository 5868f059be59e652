"""Classify recalled products into food categories based on their descriptions."""

import re
from collections.abc import Mapping
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recallmill.functions.labels import case_when
from recallmill.functions.literals import is_in

UNCATEGORIZED = "Uncategorized"

# Maps each food category to its product terms, in singular form and without accents.
FOOD_TERMS = {
    "Bakery": "bread, bagel, bun, roll, cake, cheesecake, cookie, biscuit, brownie, muffin, "
    "pastry, pie, donut, cream puff, tortilla, wafer, cracker",
    "Beverages": "juice, cider, tea, coffee, soda, lemonade, smoothie, drink, beverage, water",
    "Candy and Desserts": "chocolate, chocolate bar, candy, caramel, fudge, gummy, marshmallow, "
    "pudding, dessert",
    "Dairy and Eggs": "milk, cheese, cheddar, mozzarella, yogurt, butter, cream, ice cream, "
    "gelato, egg",
    "Fruit": "fruit, apple, apricot, peach, berry, strawberry, blueberry, cherry, grape, raisin, "
    "melon, cantaloupe, mango, pineapple, acai",
    "Grains and Baking Mixes": "flour, rice, pasta, noodle, spaghetti, oat, oatmeal, cereal, "
    "granola, quinoa, pancake mix, cake mix, baking mix",
    "Meat and Poultry": "beef, pork, chicken, turkey, ham, bacon, sausage, salami, jerky",
    "Nuts and Seeds": "nut, peanut, almond, cashew, walnut, pecan, pistachio, seed, nut butter, "
    "peanut butter, almond butter, seed butter, tahini",
    "Pickles and Ferments": "pickle, pickled beet, kimchi, sauerkraut, olive, relish",
    "Prepared Meals": "salad, coleslaw, sandwich, wrap, burrito, pizza, dumpling, spring roll, "
    "egg roll, entree, meal",
    "Sauces, Dips and Spices": "sauce, salsa, pesto, dip, hummus, guacamole, dressing, mayonnaise, "
    "paste, jam, honey, syrup, oil, spice, seasoning",
    "Seafood": "fish, tuna, salmon, trout, herring, sardine, shrimp, crab, oyster, clam",
    "Snacks": "chip, pretzel, popcorn, trail mix, snack, bar",
    "Soups": "soup, broth, chowder, stew",
    "Supplements": "supplement, vitamin, capsule, tablet, protein powder",
    "Vegetables": "vegetable, spinach, lettuce, kale, sprout, pea, bean, corn, beet, carrot, "
    "cucumber, tomato, potato, onion, pepper, mushroom",
}

ACCENTED = "àáâäãçèéêëìíîïñòóôöõùúûü"
UNACCENTED = "aaaaaceeeeiiiinooooouuuu"

# Delimiters that end a product phrase, such as the comma or "with" in "soup with rice, 8 oz".
PHRASE_DELIMITER_PATTERN = r"[,;:(\n]| (?:with|in|containing) "


def with_food_category(
    records: DataFrame, terms: Mapping[str, str] = FOOD_TERMS
) -> DataFrame:
    """Add ``food_category`` and the ``food_term`` matched in the product description.

    Uses the last match in the first phrase that contains a term, because English puts the head
    noun last: "apple cider" is a beverage and "lemon pound cake" is a bakery product. Longer terms
    take precedence over the terms they contain.
    """
    forms_by_category = {
        category: [
            form for term in terms_csv.split(", ") for form in _get_inflections(term)
        ]
        for category, terms_csv in terms.items()
    }
    pattern = _build_terms_pattern(
        [form for forms in forms_by_category.values() for form in forms]
    )
    normalized = F.translate(F.lower("product_description"), ACCENTED, UNACCENTED)
    term = F.aggregate(
        F.split(normalized, PHRASE_DELIMITER_PATTERN),
        F.lit(None).cast("string"),
        lambda acc, phrase: F.coalesce(
            acc,
            F.try_element_at(
                F.regexp_extract_all(phrase, F.lit(pattern), 0), F.lit(-1)
            ),
        ),
    )
    cases = (
        (is_in("food_term", forms), category)
        for category, forms in forms_by_category.items()
    )
    with_term = records.withColumn("food_term", term)
    return with_term.withColumn("food_category", case_when(cases, UNCATEGORIZED))


def _build_terms_pattern(terms: list[str]) -> str:
    """Build a longest-match regex, grouping terms by first letter to limit the alternatives tried."""
    by_initial = groupby(
        sorted(terms, key=lambda term: (term[0], -len(term))), itemgetter(0)
    )
    branches = (
        f"{re.escape(initial)}(?:{'|'.join(re.escape(term[1:]) for term in group)})"
        for initial, group in by_initial
    )
    return rf"\b(?:{'|'.join(branches)})\b"


def _get_inflections(term: str) -> list[str]:
    if re.search("[^aeiou]y$", term):
        return [term, f"{term[:-1]}ies"]
    return [term, f"{term}es" if term.endswith(("o", "ch", "sh", "s")) else f"{term}s"]


def count_by_food_and_cause(recalls: DataFrame) -> DataFrame:
    """Count recalls and events per food category and cause, and compute the lift of each pair.

    ``lift`` is the cause's share of the food's events divided by its share of all counted events.
    It uses events rather than recalls so that one large incident cannot skew the result.
    """

    def sum_events_by(*keys: str) -> Column:
        return F.sum("events").over(Window.partitionBy(*keys))

    counts = (
        with_food_category(recalls)
        .groupBy("food_category", F.col("reason_category").alias("category"))
        .agg(
            F.count("*").alias("recalls"), F.count_distinct("event_id").alias("events")
        )
    )
    share_in_food = F.try_divide(F.col("events"), sum_events_by("food_category"))
    overall_share = F.try_divide(sum_events_by("category"), sum_events_by())
    return counts.withColumn("lift", F.try_divide(share_in_food, overall_share))
