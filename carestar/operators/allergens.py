"""Name screen of prescriptions against recorded allergens.

The allergen of an allergy row is its description lower-cased and trimmed,
with a leading ``allergy to `` removed.  It matches a medication when it
occurs in the lower-cased medication name as whole words, bounded by the
name's ends or spaces.  This is a text screen, not clinical interaction
checking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLERGY_PREFIX = "allergy to "


def allergen(description: Column | str) -> Column:
    """Allergen named by an allergy description (NULL when nothing is left)."""
    d = F.col(description) if isinstance(description, str) else description
    text = F.trim(F.lower(d))
    stripped = F.when(
        text.startswith(ALLERGY_PREFIX), F.substring(text, len(ALLERGY_PREFIX) + 1, 1 << 30)
    ).otherwise(text)
    return F.when(stripped != F.lit(""), stripped)


def names_allergen(medication_name: Column | str, allergen_col: Column | str) -> Column:
    """Whole-word occurrence of the allergen in the medication name, ignoring case."""
    m = F.col(medication_name) if isinstance(medication_name, str) else medication_name
    a = F.col(allergen_col) if isinstance(allergen_col, str) else allergen_col
    padded_name = F.concat(F.lit(" "), F.lower(m), F.lit(" "))
    padded_allergen = F.concat(F.lit(" "), a, F.lit(" "))
    return a.isNotNull() & F.contains(padded_name, padded_allergen)


def screen(
    prescriptions: DataFrame,
    allergies: DataFrame,
    allergy_recorded_by: Column,
) -> DataFrame:
    """Pairs of a prescription and an allergy of the same patient whose allergen the
    drug name contains.

    ``prescriptions`` needs ``patient_key, medication_name``; ``allergies``
    needs ``patient_key, allergy_description, allergy_start_date``.
    ``allergy_recorded_by`` is the date condition between the two (for
    example ``allergy_start_date <= prescription_start_date``).  Allergies
    are reduced to distinct (patient, description, start, allergen) rows.  They
    meet the prescriptions by patient and word: an allergen by its first word, a drug
    by every word of its name.  So only pairs that share a word are tested in full.
    """
    named = (
        allergies.select(
            "patient_key",
            "allergy_description",
            "allergy_start_date",
            allergen("allergy_description").alias("allergen"),
        )
        .where(F.col("allergen").isNotNull() & F.col("allergy_start_date").isNotNull())
        .distinct()
        .withColumn("_first_word", F.split("allergen", " ")[0])
    )
    words = F.array_distinct(F.split(F.lower("medication_name"), " "))
    worded = prescriptions.withColumn("_word", F.explode(words))
    cond = [
        worded["patient_key"] == named["patient_key"],
        worded["_word"] == named["_first_word"],
        allergy_recorded_by,
        names_allergen(worded["medication_name"], named["allergen"]),
    ]
    return worded.join(named, cond).drop(named["patient_key"]).drop("_word", "_first_word")
