"""Priority-ordered regex rules, evaluated per row without a join or a shuffle."""

import json
import re
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, contains, from_json, get, lit, regexp_like, when

_RULES_TYPE = "array<struct<priority: bigint, regex_pattern: string, target_value: string, literal: string>>"


class RuleSet:
    """Rules grouped by kind and sorted by priority, embedded in the query plan as one array literal per kind.

    This keeps the size of the plan and generated code independent of the number of rules, whereas a
    chain of ``when(rlike(...))`` quickly becomes too large for the JIT compiler. Rules are maintained manually
    and do not grow with listing volume, so the whole table is collected to the driver.
    """

    def __init__(self, rules: DataFrame) -> None:
        rows = rules.select(
            "priority", "rule_kind", "regex_pattern", "target_value"
        ).collect()
        self._by_kind: dict[str, list[dict]] = defaultdict(list)
        for rule in sorted(rows):
            self._by_kind[rule.rule_kind].append(
                rule.asDict()
                | {"literal": extract_required_literal(rule.regex_pattern)}
            )

    @property
    def kinds(self) -> list[str]:
        return list(self._by_kind)

    def matches(self, kind: str, column: str) -> Column:
        """Return the rules of this kind that match ``column``, in priority order; null if the text is null."""
        rules = from_json(lit(json.dumps(self._by_kind.get(kind, []))), _RULES_TYPE)
        text = col(column)

        def is_match(rule: Column) -> Column:
            return contains(text, rule["literal"]) & regexp_like(
                text, rule["regex_pattern"]
            )

        return when(text.isNotNull(), F.filter(rules, is_match))

    def first_target(self, kind: str, column: str) -> Column:
        """Return the target value of the first matching rule of this kind, or null if none matches."""
        return get(self.matches(kind, column), 0)["target_value"]


def extract_required_literal(pattern: str) -> str:
    """Return a substring that every match of ``pattern`` must contain, or an empty string if none can be inferred.

    Used as a prefilter: a substring check is several times cheaper than the regex and rejects most inputs.
    """
    simplified = re.sub(r"\\.", ".", pattern)
    has_flags_or_unsupported_escapes = re.search(r"\(\?[^:]|\\[^bBdDsSwW\W]", pattern)
    has_nested_class = re.search(r"\[\^?\]|\[[^\]]*\[", simplified)
    if has_flags_or_unsupported_escapes or has_nested_class:
        return ""
    simplified = re.sub(r"\[[^\]]*\]", ".", simplified)
    while (collapsed := re.sub(r"\([^()]*\)", ".", simplified)) != simplified:
        simplified = collapsed
    if "|" in simplified:
        return ""
    without_quantifiers = re.sub(r".(?:[?*+]|\{[^}]*\})+", ".", simplified)
    return max(re.findall("[a-z0-9 &']*", without_quantifiers), key=len)
