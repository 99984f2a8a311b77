"""Normalisation of obfuscated text: homoglyphs, accents, invisible characters and leetspeak."""

import re
import unicodedata

# Cyrillic, Greek and phonetic letters that look like Latin ones.
HOMOGLYPHS = {
    **dict(zip("АВЕЅІЈКМНОРСТУХ", "abesijkmhopctyx")),
    **dict(zip("авеѕіјкмнорстухԁһԛԝ", "abesijkmhopctyxdhqw")),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "abezhikmnoptyx")),
    **dict(zip("αβεικνορτυχ", "abeikvoptux")),
    **dict(zip("ıɑɡłøđ", "iaglod")),
}

# Digits and symbols used in place of letters. 1 may be i or l; see ``is_equivalent_spelling``.
LEET_SUBSTITUTIONS = str.maketrans("0345789@$!", "oeastbgasi")

_LEET_RUN_PATTERN = re.compile(r"[0-9@$!]+")


class _LazyTranslationTable(dict):
    """A ``str.translate`` table that computes and caches each mapping on first lookup."""

    def __missing__(self, codepoint: int) -> str:
        decomposed = unicodedata.normalize("NFKD", chr(codepoint))
        visible = (
            char
            for char in decomposed
            if unicodedata.category(char) not in ("Mn", "Cf")
        )
        folded = "".join(HOMOGLYPHS.get(char, char).casefold() for char in visible)
        self[codepoint] = "".join(
            char if char.isalnum() or char in "@$!" else " " for char in folded
        )
        return self[codepoint]


_TRANSLATION_TABLE = _LazyTranslationTable()


def normalise_text(text: str) -> str:
    """Return de-obfuscated lower-case words joined by single spaces. Numbers are preserved."""
    return " ".join(
        _LEET_RUN_PATTERN.sub(_decode_leet, text.translate(_TRANSLATION_TABLE)).split()
    )


def skeleton(normalised: str) -> str:
    """Map 1 and l to i in normalised text, giving a key shared by all equivalent spellings."""
    return normalised.replace("1", "i").replace("l", "i")


def is_equivalent_spelling(candidate: str, target: str) -> bool:
    """Check whether two normalised texts with the same skeleton match, treating 1 as i or l."""
    return candidate == target or all(
        a == b or "1" in (a, b) for a, b in zip(candidate, target)
    )


def _decode_leet(run: re.Match) -> str:
    """Decode the digits and symbols in a word to letters, dropping trailing symbols."""
    text, (start, end) = run.string, run.span()
    follows_letter = text[start - 1 : start].isalpha()
    leet_chars = run[0] if follows_letter else run[0].lstrip("!")
    if text[end : end + 1].isalpha():
        return leet_chars.translate(LEET_SUBSTITUTIONS)
    if follows_letter:
        return leet_chars.rstrip("@$!").translate(LEET_SUBSTITUTIONS)
    return leet_chars.strip("@$!")
