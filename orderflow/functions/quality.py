"""Data quality rules for order events."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, col, expr, when

from orderflow.schemas import EVENT_TYPES, ITEM_ADDED


@dataclass(frozen=True)
class Rule:
    """A validation rule: events matching ``scope`` must satisfy ``requirement``.

    Both are SQL predicates that never evaluate to null.
    """

    name: str
    requirement: str
    scope: str = "true"

    def applies(self) -> Column:
        return expr(self.scope)

    def is_broken(self) -> Column:
        return expr(self.breach)

    @property
    def breach(self) -> str:
        return f"({self.scope}) AND NOT ({self.requirement})"


_ITEM_EVENT_CONDITION = f"event_type <=> '{ITEM_ADDED}'"

EVENT_TYPE_RULE = Rule(
    "bad_event_type", f"event_type IS NOT NULL AND event_type IN {EVENT_TYPES}"
)
EVENT_TIMESTAMP_RULE = Rule("missing_event_timestamp", "event_timestamp IS NOT NULL")
RULES = (
    Rule("missing_event_id", "event_id IS NOT NULL"),
    EVENT_TYPE_RULE,
    Rule("missing_order_id", "order_id IS NOT NULL"),
    Rule("missing_customer_id", "customer_id IS NOT NULL"),
    EVENT_TIMESTAMP_RULE,
    Rule("missing_product_id", "product_id IS NOT NULL", _ITEM_EVENT_CONDITION),
    Rule(
        "bad_quantity", "quantity IS NOT NULL AND quantity > 0", _ITEM_EVENT_CONDITION
    ),
    Rule(
        "bad_unit_price",
        "unit_price IS NOT NULL AND unit_price > 0",
        _ITEM_EVENT_CONDITION,
    ),
)
# Rules that still apply in Silver, where a null timestamp means the source string could not be parsed.
TYPED_RULES = tuple(rule for rule in RULES if rule is not EVENT_TIMESTAMP_RULE)


def is_valid(rules: tuple[Rule, ...] = RULES) -> Column:
    """Return whether an event passes all rules. Never null, so the predicate and its negation cover every row."""
    return ~expr(" OR ".join(rule.breach for rule in rules))


def has_only_null_type_violation() -> Column:
    """Return whether a null ``event_type`` is the event's only rule violation.

    A plain ``event_type IN (...)`` predicate evaluates to null for such an event, so a filter and its
    negation would both drop it.
    """
    return col("event_type").isNull() & is_valid(
        tuple(rule for rule in RULES if rule is not EVENT_TYPE_RULE)
    )


def get_failed_rules() -> Column:
    """Return the names of the rules that an event fails, in the order of ``RULES``."""
    return array_compact(array(*(when(rule.is_broken(), rule.name) for rule in RULES)))
