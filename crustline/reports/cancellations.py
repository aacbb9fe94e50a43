"""Reports on cancellation reasons and the parties responsible for them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_instr,
    regexp_substr,
    struct,
    trim,
    when,
)

from crustline.functions.rounding import percentage
from crustline.functions.terms import is_delivered
from crustline.operators.joins import global_aggregate

# All patterns are regular expressions matched on whole words. "external" means no one is at fault.
# Synonyms for each party.
PARTY_PATTERNS = {
    "customer": "customer|client|guest|recipient|buyer",
    "kitchen": "restaurant|pizzeria|kitchen|store|shop|chef|cook|baker|staff|manager|dispatch(er)?",
    "runner": "runner|courier|rider|driver|delivery (guy|man|woman|person)",
    "external": "app|website|system|server|network|call|police",
}
# Prefix that marks a party as the actor: "by" or the start of a clause.
ACTOR_PREFIX_PATTERN = (
    r"(\A|[.,;:!(-]|\b(by|and|but|so|as|since|when|after|that)\b)\s*((the|an?|our) )?"
)
# Suffix that rules a party out as the actor: it only reported the problem or was affected by it.
NON_ACTOR_SUFFIX_PATTERN = (
    r"sa(id|ys)|report\w*|complain\w*|found|wait\w*|(could ?n.t|unable to) (reach|contact)"
    r"|(was|got|is) (told|kept|sent|given|stuck|held|hit|robbed|attacked|turned)|stuck"
)
# Fallback phrases that identify the cause when no actor is named. Ambiguous words such as
# "accident", "crashed" or "late" are omitted because they could apply to any party.
CAUSE_PHRASES = {
    "customer": (
        r"(nobody|no.one|not) (was )?(at the door|(at )?home|answer\w*)",
        r"no answer|(could ?n.t|unable to) (reach|contact) (the )?(customer|client|guest)",
        r"changed? (of|\w+) mind",
        r"(wrong|incomplete|bad) address|address (not found|wrong|unknown)",
        r"(payment|card) (was )?(declined|failed|refused)",
        r"duplicate order|ordered (twice|by (mistake|accident))",
    ),
    "kitchen": (
        r"at the counter|au comptoir|an der theke|en el mostrador|al bancone",
        r"oven",
        r"out of (dough|stock|cheese|sauce|toppings?|ingredients?|boxes)|sold out",
        r"waited too long|kept waiting|(order|pizza|food) (was )?not ready",
        r"burnt|burned|undercooked|wrong (pizza|toppings?)",
    ),
    "runner": (
        r"flat (tyre|tire)|puncture|out of (fuel|petrol)",
        r"(bike|bicycle|moped|scooter|car|van) (broke\w*|breakdown|trouble|would ?n.t start)",
    ),
    "external": (
        r"storm\w*|snow\w*|flood\w*|weather|traffic",
        r"roads? (closed|closure|blocked)|power (cut|outage)",
    ),
}
UNKNOWN_CAUSE = "unknown"

CausePhrases = Mapping[str, Sequence[str]]


def classify_cancellation_cause(
    reason: Column, phrases: CausePhrases = CAUSE_PHRASES
) -> Column:
    """Classify a cancellation reason by responsible party, or ``unknown`` if nothing matches.

    Matching is case-insensitive. It uses the first party named as an actor and falls back to the
    first matching phrase. Text after "because" or "due to" takes precedence over the rest.
    """
    actor_patterns = {
        cause: rf"{ACTOR_PREFIX_PATTERN}({synonyms})s?\b(?! ({NON_ACTOR_SUFFIX_PATTERN})\b)"
        for cause, synonyms in PARTY_PATTERNS.items()
        if cause in phrases
    }
    phrase_patterns = {
        cause: rf"\b({'|'.join(patterns)})\b" for cause, patterns in phrases.items()
    }
    explanation = regexp_substr(reason, lit(r"(?is)(?<=\bbecause\b|\bdue to\b).+"))

    def match_cause(text: Column) -> Column:
        return coalesce(
            _first_matching_cause(text, actor_patterns),
            _first_matching_cause(text, phrase_patterns),
        )

    explanation_cause = when(explanation.isNotNull(), match_cause(explanation))
    return coalesce(explanation_cause, match_cause(reason), lit(UNKNOWN_CAUSE))


def cancellation_reasons(deliveries: DataFrame) -> DataFrame:
    """Return the cancellation count, post-pickup count and share per trimmed, lowercased reason."""
    cancelled = deliveries.filter(~is_delivered())
    return (
        cancelled.groupBy(lower(trim("cancellation")).alias("reason"))
        .agg(
            count("*").alias("cancellations"),
            count("pickup_time").alias("after_pickup"),
        )
        .withColumn(
            "share", col("cancellations") / global_aggregate(cancelled, count("*"))
        )
    )


def cancellation_cause_groups(
    deliveries: DataFrame, phrases: CausePhrases = CAUSE_PHRASES
) -> DataFrame:
    """Return `cancellation_reasons` with a ``cause`` column and a flag for runner-caused reasons."""
    reasons = cancellation_reasons(deliveries)
    classified = reasons.select(
        classify_cancellation_cause(col("reason"), phrases).alias("cause"), "*"
    )
    return classified.withColumn("counts_against_runner", col("cause") == "runner")


def runner_fair_success_rate(
    deliveries: DataFrame, phrases: CausePhrases = CAUSE_PHRASES
) -> DataFrame:
    """Return each runner's cancellation counts by cause, with overall and fair success rates.

    The fair rate counts only runner-caused cancellations as failures.
    """
    attempts = deliveries.filter(
        isnotnull("runner_id") & isnotnull("order_id")
    ).withColumn(
        "cause",
        when(
            ~is_delivered(), classify_cancellation_cause(col("cancellation"), phrases)
        ),
    )
    delivered_count = count_if(isnull("cause"))
    runner_fault_count = count_if(col("cause") == "runner")
    return attempts.groupBy("runner_id").agg(
        count("*").alias("total_orders_assigned"),
        delivered_count.alias("total_orders_delivered"),
        *[
            count_if(col("cause") == cause).alias(f"{cause}_cancellations")
            for cause in (*phrases, UNKNOWN_CAUSE)
        ],
        percentage(delivered_count, count("*")).alias("successful_delivery_perc"),
        percentage(delivered_count, delivered_count + runner_fault_count).alias(
            "fair_delivery_perc"
        ),
    )


def _first_matching_cause(text: Column, patterns: Mapping[str, str]) -> Column:
    """Return the cause whose pattern matches earliest in the text, or null if none matches."""
    matches = []
    for cause, pattern in patterns.items():
        position = regexp_instr(text, lit(f"(?iU){pattern}"))
        candidate = struct(position.alias("position"), lit(cause).alias("cause"))
        matches.append(when(position > 0, candidate))
    return array_min(array(*matches))["cause"] if matches else lit(None)
