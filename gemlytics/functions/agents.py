"""Browser and operating-system families from a user agent.

Each family is the label of the first rule that holds; a rule holds when all
the substrings of one of its alternatives occur in the agent (case-sensitive).
A NULL or empty agent has no family (NULL); an agent no rule matches is
``Other``.  The rule lists are plain data so a deployment can swap them; they
compile to one CASE WHEN chain of substring tests, which Spark evaluates in
generated code with no Python round trip.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# (label, alternatives); an alternative is a tuple of substrings that must all occur.
Rule = tuple[str, Sequence[Sequence[str]]]

# Browser family rules, first match wins.
BROWSER_RULES: list[Rule] = [
    ("Edge", [("Edg/",)]),
    ("Samsung Internet", [("SamsungBrowser/",)]),
    ("Chrome Mobile iOS", [("CriOS/",)]),
    ("Firefox", [("Firefox/",)]),
    ("Chrome Mobile", [("Chrome/", "Mobile")]),
    ("Chrome", [("Chrome/",)]),
    ("Mobile Safari", [("Safari/", "Mobile")]),
    ("Safari", [("Safari/",)]),
    ("IE", [("Trident/",), ("MSIE ",)]),
]

# Operating-system family rules, first match wins.
OS_RULES: list[Rule] = [
    ("Windows", [("Windows",)]),
    ("iOS", [("iPhone",), ("iPad",)]),
    ("Mac OS X", [("Mac OS X",)]),
    ("Android", [("Android",)]),
    ("Linux", [("Linux",)]),
]

FALLBACK_LABEL = "Other"


def _alternative(agent: Column, parts: Sequence[str]) -> Column:
    cond = None
    for part in parts:
        test = agent.contains(part)
        cond = test if cond is None else cond & test
    return cond


def classify(agent: Column, rules: Sequence[Rule], fallback: str = FALLBACK_LABEL) -> Column:
    """Label of the first matching rule; NULL for a NULL or empty agent."""
    expr = F.when(agent.isNull() | (agent == ""), F.lit(None).cast("string"))
    for label, alternatives in rules:
        cond = None
        for alt in alternatives:
            test = _alternative(agent, alt)
            cond = test if cond is None else cond | test
        expr = expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(fallback))


def browser_family(agent: Column) -> Column:
    return classify(agent, BROWSER_RULES)


def os_family(agent: Column) -> Column:
    return classify(agent, OS_RULES)
