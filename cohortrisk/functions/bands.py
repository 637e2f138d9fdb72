"""Clinical bands and display labels. Numeric prefixes make band labels sort in band order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortrisk.functions.columns import as_column

# Published band labels (in Vietnamese), in ascending order.
AGE_BANDS = ("1. Duoi 40", "2. 40-50 tuoi", "3. 51-60 tuoi", "4. Tren 60")
BMI_BANDS = ("1. Thieu can", "2. Binh thuong", "3. Thua can", "4. Beo phi")
PRESSURE_BANDS = (
    "1. HA Binh thuong",
    "2. HA Hoi cao",
    "3. Tang HA Do 1",
    "4. Tang HA Do 2",
)

# Published labels for the factor codes: female/male, normal/high/very high, and no/yes.
GENDER_LABELS = {1: "Nu", 2: "Nam"}
LEVEL_LABELS = {1: "B.Thuong", 2: "Cao", 3: "Rat cao"}
FLAG_LABELS = {0: "Khong", 1: "Co"}
FACTOR_LABELS = {
    "gender": GENDER_LABELS,
    "cholesterol": LEVEL_LABELS,
    "gluc": LEVEL_LABELS,
    "smoke": FLAG_LABELS,
    "alco": FLAG_LABELS,
    "active": FLAG_LABELS,
}


def first_match(labels: tuple[str, ...], *conditions: Column) -> Column:
    """Return the label of the first true condition, or the last label if all are false or null."""
    band = F.when(conditions[0], labels[0])
    for label, condition in zip(labels[1:-1], conditions[1:], strict=True):
        band = band.when(condition, label)
    return band.otherwise(labels[-1])


def age_band(years: Column | str = "age_years") -> Column:
    """Bin age as under 40, 40-50, 51-60 or over 60. Null ages fall into the oldest band."""
    years = as_column(years)
    return first_match(
        AGE_BANDS, years < 40, years.between(40, 50), years.between(51, 60)
    )


def bmi_band(bmi: Column | str = "bmi") -> Column:
    """Bin BMI as underweight, normal, overweight or obese."""
    bmi = as_column(bmi)
    return first_match(BMI_BANDS, bmi < 18.5, bmi < 25, bmi < 30)


def pressure_band(
    systolic: Column | str = "ap_hi", diastolic: Column | str = "ap_lo"
) -> Column:
    """Bin blood pressure as normal, elevated, stage 1 or stage 2.

    A reading is stage 1 if either value is in the stage 1 range. This is checked before stage 2,
    so 180/85 and 135/110 are both stage 1. Published reports depend on this behaviour. The advice
    rules use separate thresholds and flag both readings as dangerous.
    """
    sbp = as_column(systolic)
    dbp = as_column(diastolic)
    return first_match(
        PRESSURE_BANDS,
        (sbp < 120) & (dbp < 80),
        sbp.between(120, 129) & (dbp < 80),
        sbp.between(130, 139) | dbp.between(80, 89),
    )
