"""Short fixed word lists, and patterns made from the terms of a vocabulary table.

Degree titles, founder titles and study areas are data: they come from the ``vocabularies`` table.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

# Forms of address and name suffixes that are no part of a person's name.
HONORIFICS = ["Dr", "Prof", "Mr", "Mrs", "Ms", "Herr", "Frau", "Freiherr", "Sir", "Jr", "Sr"]

# Levels of education in the order in which they are listed.
DEGREE_LEVELS = ["PhD", "MBA", "Masters", "Bachelors", "Apprenticeship", "Diplom", "Pre-tertiary", "Other"]

# Institution-type keywords, tested in order on lower-cased names.
UNIVERSITY_KEYWORDS = ["uni", "institute of technology", "sciences po", "école"]
HOCHSCHULE_KEYWORDS = ["fh", "ph", "hs", "haw", "htwg", "hft", "hfw", "hdm", "hfg"]

# Countries searched first, in this order, when locating an institution.
PRIORITY_COUNTRIES = ["Germany", "France", "Switzerland", "Netherlands", "Austria", "Italy", "Denmark",
                      "United Kingdom", "Poland", "Australia", "Portugal", "United States", "Spain", "India", "China",
                      "Ukraine"]

# Ranking used to pick a founder's highest education level.
HIGHEST_LEVEL_ORDER = ["PhD", "MBA", "Masters", "Diplom", "Bachelors", "Apprenticeship", "Other", "Pre-tertiary"]


def any_term(terms: Iterable[str]) -> str:
    """A pattern for any of ``terms`` as whole words. Dots, hyphens and spaces may be missing or differ, so ``B Sc`` also
    stands for ``B.Sc.``; of terms that start together the longest counts."""
    words = {tuple(re.findall(r"[^\W_]+", term)) for term in terms} - {()}
    spelled = sorted((r"[^\p{L}\p{N}]*".join(w) for w in words), key=lambda p: (-len(p), p))
    return r"(?<![\p{L}\p{N}])(?:" + "|".join(spelled) + r")(?![\p{L}\p{N}])" if spelled else r"(?!)"
