"""Rules that turn a person's features and risk into a verdict and ordered advice."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortrisk.functions.columns import as_column, lookup, names_where


@dataclass(frozen=True)
class AdviceRule:
    """An advice message and the condition that triggers it.

    ``when`` is a SQL predicate on the features. ``{bmi}`` in ``message`` is a placeholder for the
    BMI. ``followed`` maps features to SQL expressions for their values if the advice is followed.
    """

    code: str
    when: str
    message: str
    followed: Mapping[str, str] = field(default_factory=dict)

    def applies(self) -> Column:
        return F.expr(self.when)


HEALTHY_PRESSURE = {"ap_hi": "least(ap_hi, 120)", "ap_lo": "least(ap_lo, 80)"}

DANGEROUS_PRESSURE = AdviceRule(
    "bp_danger",
    "ap_hi >= 140 OR ap_lo >= 90",
    "Your blood pressure is dangerously high. Monitor it daily, cut down on salt and consider "
    "medication prescribed by your doctor.",
    HEALTHY_PRESSURE,
)
ELEVATED_PRESSURE = AdviceRule(
    "bp_elevated",
    f"(ap_hi >= 130 OR ap_lo >= 85) AND NOT ({DANGEROUS_PRESSURE.when})",
    "Your blood pressure is a little high. Adjust your diet now to keep it from rising further.",
    HEALTHY_PRESSURE,
)

ADVICE_RULES = (
    DANGEROUS_PRESSURE,
    ELEVATED_PRESSURE,
    AdviceRule(
        "weight",
        "bmi >= 25",
        "Your BMI is {bmi}, above the healthy range. Aim to lose 5–10% of your body weight.",
        {"weight": "weight * 0.9D"},
    ),
    AdviceRule(
        "blood_chemistry",
        "cholesterol > 1 OR gluc > 1",
        "Your cholesterol or glucose is high. Eat less animal fat and sugar, and more fibre.",
        {"cholesterol": "1", "gluc": "1"},
    ),
    AdviceRule(
        "smoking",
        "smoke != 0",
        "Quit smoking: it is the surest way to protect your blood vessels.",
        {"smoke": "0"},
    ),
    AdviceRule(
        "activity",
        "active = 0",
        "Get moving: walk for 30 minutes daily.",
        {"active": "1"},
    ),
)

ALL_CLEAR = AdviceRule(
    "all_clear",
    "probability_pct < 50",
    "All your readings look healthy. Keep it up.",
)

# User-facing message for each verdict, shown before the disease probability.
VERDICT_MESSAGES = {
    "at_risk": "Warning: you are at risk of heart disease.",
    "safe": "Good news: you are not likely to have heart disease.",
}


def advice_codes(
    rules: Sequence[AdviceRule] = ADVICE_RULES, fallback: AdviceRule | None = ALL_CLEAR
) -> Column:
    """Return the codes of the matching rules, in rule order.

    The fallback is considered only if no rule matches, so a person with healthy readings but a
    predicted risk of 50% or more gets an empty array.
    """
    conditions = {rule.code: rule.applies() for rule in rules}
    if fallback:
        negated_conditions = [f"({rule.when}) IS NOT TRUE" for rule in rules]
        conditions[fallback.code] = F.expr(
            " AND ".join([*negated_conditions, f"({fallback.when})"])
        )
    return names_where(conditions)


def bmi_text(bmi: Column | str = "bmi") -> Column:
    """Format BMI for messages, rounding the exact value half-even to one decimal place."""
    return F.format_number(bmi, 1)


def advice_message(
    code: Column | str, rules: Sequence[AdviceRule] = (*ADVICE_RULES, ALL_CLEAR)
) -> Column:
    """Render the message for an advice code, substituting the row's BMI where needed."""
    template = lookup(code, {rule.code: rule.message for rule in rules})
    rendered = F.replace(template, F.lit("{bmi}"), bmi_text())
    return F.when(template.contains("{bmi}"), rendered).otherwise(template)


def pressure_advice_level() -> Column:
    """Return the code of the matching blood pressure rule, or ``none``."""
    return (
        F.when(DANGEROUS_PRESSURE.applies(), DANGEROUS_PRESSURE.code)
        .when(ELEVATED_PRESSURE.applies(), ELEVATED_PRESSURE.code)
        .otherwise("none")
    )


def predicted_class(probability: Column | str = "probability") -> Column:
    """Return 1 if the disease probability is strictly greater than 0.5, else 0."""
    return (as_column(probability) > 0.5).cast("int")


def verdict(probability: Column | str = "probability") -> Column:
    """Map the predicted class to ``at_risk`` or ``safe``, or null if the probability is null."""
    return lookup(predicted_class(probability), {1: "at_risk", 0: "safe"})


def format_percent(value: Column | str = "probability_pct") -> Column:
    """Format a percentage for messages, rounding the exact value half-even to two decimals."""
    return F.concat(F.format_number(value, 2), F.lit("%"))


def verdict_line() -> Column:
    """Format a scored form's verdict and disease probability as a single line."""
    message = lookup("verdict", VERDICT_MESSAGES)
    return F.concat(
        message, F.lit(" Probability of disease: "), format_percent(), F.lit(".")
    )
