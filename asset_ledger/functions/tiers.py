"""Environment tier of a workspace, decided by its name.

Two rule sets exist and deliberately disagree on some names:

* the audit rules, used when audit events are folded into the inventory,
  match hyphen-delimited tokens of the lower-cased name;
* the seed rules, used when the inventory is seeded from the listing, match
  hyphenated substrings, suffixes and prefixes, and flag a workspace as
  deprecated exactly when its tier is SIT.

Both are plain Column expressions (a ``CASE WHEN`` chain folded from a rule
list), so they run inside whole-stage code generation.  The first rule that
applies wins; a null name is ``Unclassified`` and not deprecated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from asset_ledger.schema import TIER_UNCLASSIFIED

# Audit rules in order: tier, hyphen-delimited tokens, plain substrings.
AUDIT_TIER_RULES = [
    ("Production", ["prod"], []),
    ("Test", ["cat", "test"], []),
    ("SIT", ["sit"], ["devsit"]),
    ("Dev", ["dev"], []),
]

# The audit rules flag a workspace deprecated when the SIT rule matches,
# whichever tier won.
AUDIT_DEPRECATED_RULE = (["sit"], ["devsit"])

# Seed rules in order: tier, substrings, suffixes, prefixes, exact '-' parts.
SEED_TIER_RULES = [
    ("Production", ["-prod-"], ["-prod"], [], ["prod"]),
    ("Test", ["-cat-", "-test-"], ["-cat", "-test"], [], []),
    ("SIT", ["-sit-", "devsit"], ["-sit"], [], []),
    ("Dev", ["-dev-"], ["-dev"], ["dev-"], []),
]
SEED_DEPRECATED_TIER = "SIT"


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions) if conditions else F.lit(False)


def _token(name: Column, word: str) -> Column:
    # `word` is a plain lower-case word; hyphen or the ends delimit tokens.
    return name.rlike(f"(^|-){word}(-|$)")


def _audit_match(name: Column, tokens: list[str], substrings: list[str]) -> Column:
    return _any([_token(name, t) for t in tokens] + [name.contains(s) for s in substrings])


def _seed_match(name: Column, substrings, suffixes, prefixes, parts) -> Column:
    conds = [name.contains(s) for s in substrings]
    conds += [name.endswith(s) for s in suffixes]
    conds += [name.startswith(s) for s in prefixes]
    conds += [F.array_contains(F.split(name, "-"), p) for p in parts]
    return _any(conds)


def _sql_quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _audit_sql(n: str, tokens: list[str], substrings: list[str]) -> str:
    conds = [f"{n} RLIKE {_sql_quote(f'(^|-){t}(-|$)')}" for t in tokens]
    conds += [f"contains({n}, {_sql_quote(x)})" for x in substrings]
    return "(" + " OR ".join(conds) + ")" if conds else "false"


def _seed_sql(n: str, substrings, suffixes, prefixes, parts) -> str:
    conds = [f"contains({n}, {_sql_quote(x)})" for x in substrings]
    conds += [f"endswith({n}, {_sql_quote(x)})" for x in suffixes]
    conds += [f"startswith({n}, {_sql_quote(x)})" for x in prefixes]
    conds += [f"array_contains(split({n}, '-'), {_sql_quote(x)})" for x in parts]
    return "(" + " OR ".join(conds) + ")" if conds else "false"


def _case_sql(rules: list[tuple[str, str]]) -> str:
    whens = " ".join(f"WHEN coalesce({cond}, false) THEN {_sql_quote(tier)}" for tier, cond in rules)
    return f"CASE {whens} ELSE {_sql_quote(TIER_UNCLASSIFIED)} END"


def _lowered(name: str) -> str:
    return f"lower(`{name}`)"


def _chain(rules: list[tuple[str, Column]]) -> Column:
    expr = None
    for tier, cond in rules:
        expr = F.when(cond, F.lit(tier)) if expr is None else expr.when(cond, F.lit(tier))
    return expr.otherwise(F.lit(TIER_UNCLASSIFIED))


def classify_tier(name: Column | str) -> Column:
    """Tier by the audit rules; null names are Unclassified."""
    if isinstance(name, str):
        n = _lowered(name)
        return F.expr(_case_sql([(tier, _audit_sql(n, tok, sub))
                                 for tier, tok, sub in AUDIT_TIER_RULES]))
    n = F.lower(name)
    rules = [(tier, F.coalesce(_audit_match(n, tok, sub), F.lit(False)))
             for tier, tok, sub in AUDIT_TIER_RULES]
    return _chain(rules)


def flag_deprecated(name: Column | str) -> Column:
    """Deprecation flag by the audit SIT rule; never null."""
    tokens, substrings = AUDIT_DEPRECATED_RULE
    if isinstance(name, str):
        return F.expr(f"coalesce({_audit_sql(_lowered(name), tokens, substrings)}, false)")
    n = F.lower(name)
    return F.coalesce(_audit_match(n, tokens, substrings), F.lit(False))


def classify_tier_seed(name: Column | str) -> Column:
    """Tier by the seed rules; null names are Unclassified."""
    if isinstance(name, str):
        n = _lowered(name)
        return F.expr(_case_sql([(tier, _seed_sql(n, *rest)) for tier, *rest in SEED_TIER_RULES]))
    n = F.lower(name)
    rules = [(tier, F.coalesce(_seed_match(n, *rest), F.lit(False)))
             for tier, *rest in SEED_TIER_RULES]
    return _chain(rules)


def flag_deprecated_seed(tier: Column) -> Column:
    """Deprecation flag by the seed rules: the tier is SIT."""
    return F.coalesce(tier == F.lit(SEED_DEPRECATED_TIER), F.lit(False))
