"""Activity label normalisation and the rule-based collapse into categories."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space at either end of a label: ASCII white space
# (vertical tab included), every Unicode separator (no-break space, thin spaces, ideographic space, line
# and paragraph separators), the information separators U+001C..U+001F and NEL.
_WS = r"[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]"
TRIM_PATTERN = rf"^{_WS}+|{_WS}+$"
# The same characters listed one by one, for Spark's native trim: ASCII white
# space, U+001C..U+001F, NEL, and the Unicode separators (space, no-break
# space, ogham space mark, U+2000..U+200A, line and paragraph separators,
# narrow no-break space, medium mathematical space, ideographic space).
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

UNKNOWN_ACTIVITY = "UNKNOWN_ACTIVITY"

# The eight ordered category rules of the discovery stage: (category, triggers).
# A trigger is a substring of the normalised label; a trigger ending in "(w)"
# must match as a whole word.  A label that already contains a category name
# also matches that rule.  The first matching rule wins.
DEFAULT_CATEGORY_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("pregnancy & fetal care",
     ("pregnan", "prenatal", "amniotic", "fetal", "uterine fundal", "childbirth")),
    ("mental/behavioral health",
     ("depression", "patient health questionnaire", "phq", "anxiety", "mental health",
      "cognitive and behavioral therapy")),
    ("substance/abuse screening",
     ("substance use", "drug abuse", "alcohol use disorders identification test",
      "audit-c", "audit c", "auditc")),
    ("renal/dialysis",
     ("renal dialysis", "hemodialysis", "haemodialysis")),
    ("oncology therapy",
     ("chemotherapy", "radiation therapy", "teleradiotherapy")),
    ("cardiology procedures/tests",
     ("electrical cardioversion", "electrocardiographic", "ecg", "echocardiography")),
    ("imaging tests",
     ("x-ray(w)", "radiograph", "mammography", "bone density scan", "computed tomography",
      "magnetic resonance", "ultrasound")),
    ("lab tests / std panel",
     ("hemoglobin", "hematocrit", "platelet count", "cytopathology", "smear", "chlamydia",
      "gonorrhea", "syphilis", "hepatitis", "human immunodeficiency virus", "hiv(w)")),
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_label(label: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; case and inner text are kept.

    Native ``trim`` over the listed characters (equivalent to removing
    ``TRIM_PATTERN`` matches, and cheaper than a regular expression).
    """
    return F.trim(_col(label), F.lit(WHITE_SPACE_CHARS))


def discovery_label(label: Column | str, unknown: str = UNKNOWN_ACTIVITY.lower()) -> Column:
    """Trimmed, lowercased label; null becomes ``unknown_activity``."""
    return F.coalesce(F.lower(trim_label(label)), F.lit(unknown))


def _escape(text: str) -> str:
    """Escape regex metacharacters only, so the pattern reads the same in Java and RE2."""
    return re.sub(r"([.^$*+?()\[\]{}|\\])", r"\\\1", text)


def rule_pattern(triggers: Sequence[str]) -> str:
    """One regular expression matching any trigger (``(w)`` marks a whole word)."""
    parts = []
    for trig in triggers:
        if trig.endswith("(w)"):
            parts.append(r"\b" + _escape(trig[:-3]) + r"\b")
        else:
            parts.append(_escape(trig))
    return "|".join(parts)


def rule_condition(label: Column, category: str, triggers: Sequence[str]) -> Column:
    """True when the label holds one of the triggers or the category name.

    Plain triggers are byte-level substring tests; a whole-word trigger is a
    substring test first and a word-boundary regular expression only then.
    Equivalent to ``label.rlike(rule_pattern(triggers)) | label.contains(category)``.
    """
    cond = label.contains(category)
    for trig in triggers:
        if trig.endswith("(w)"):
            word = trig[:-3]
            cond = cond | (label.contains(word) & label.rlike(r"\b" + _escape(word) + r"\b"))
        else:
            cond = cond | label.contains(trig)
    return cond


def collapse_label(
    label: Column | str,
    rules: Sequence[tuple[str, Sequence[str]]] = DEFAULT_CATEGORY_RULES,
) -> Column:
    """Replace a normalised label by the category of the first rule it matches.

    A rule matches when one of its triggers occurs in the label, or when the
    label already contains the category name.  Unmatched labels are returned
    unchanged.  The whole chain is a single ``CASE WHEN`` expression.
    """
    lab = _col(label)
    expr = None
    for category, triggers in rules:
        cond = rule_condition(lab, category, triggers)
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    return lab if expr is None else expr.otherwise(lab)


def activity_category(
    description: Column | str,
    rules: Sequence[tuple[str, Sequence[str]]] = DEFAULT_CATEGORY_RULES,
) -> Column:
    """Discovery label of a raw description: trimmed, lowercased, collapsed by rule."""
    return collapse_label(discovery_label(description), rules)
