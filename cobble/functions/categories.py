"""Ordered keyword rules that give each product title one category."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Product category rules for pet-supply titles, in priority order: the first
# rule with any keyword occurring in the lower-cased title wins.
CATEGORY_RULES = [
    ("Beds and houses", ["bed", "sofa", "mat", "kennel", "house", "cushion"]),
    ("Toys", ["toy", "ball", "chew", "squeak", "teaser"]),
    ("Leashes and harnesses", ["collar", "leash", "harness"]),
    ("Grooming", ["brush", "grooming", "comb", "hair removal", "steamy"]),
    ("Feeders", ["bowl", "feeder", "water bottle", "drinking"]),
    ("Carriers", ["bag", "carrier", "backpack"]),
    ("Clothing", ["clothes", "costume", "apparel"]),
    ("Toilet supplies", ["diaper", "pee pad", "litter"]),
]
# Label for titles that match no rule, NULL titles included.
DEFAULT_CATEGORY = "Other"


def keyword_category(title, rules=CATEGORY_RULES, default: str = DEFAULT_CATEGORY) -> Column:
    """First matching rule's label for ``title``; ``default`` otherwise.

    Keywords are plain substrings (no regular expressions), matched against the
    lower-cased title, so they also match inside words.
    """
    lowered = F.lower(F.col(title) if isinstance(title, str) else title)
    expr = None
    for label, words in rules:
        cond = None
        for w in words:
            hit = lowered.contains(w.lower())
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def display_label(rank, title, width: int = 50) -> Column:
    """``'#<rank>: <first width code points of title>...'``; NULL title gives ''."""
    r = F.col(rank) if isinstance(rank, str) else rank
    t = F.col(title) if isinstance(title, str) else title
    return F.concat(F.lit("#"), r.cast("string"), F.lit(": "),
                    F.coalesce(F.substring(t, 1, width), F.lit("")), F.lit("..."))
