"""Porter stemmer (M. F. Porter, "An algorithm for suffix stripping", 1980), with the standard revisions.

The revisions: words of one or two characters are unchanged, ``bli`` becomes ``ble`` and ``logi`` becomes ``log``.
Rule conditions are evaluated on a word's consonant-vowel pattern: ``c`` for each consonant, ``v`` for each vowel.
"""

import re

# Suffix-to-replacement mappings for steps 2, 3 and 4 of the paper.
DOUBLE_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "bli": "ble",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
    "logi": "log",
}
DERIVED_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
FINAL_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(),
    "",
)

# One tuple per step: suffixes (longest first), their replacements, and the minimum measure of the remaining stem.
_SUFFIX_STEPS = [
    (tuple(sorted(replacements, key=len, reverse=True)), replacements, min_measure)
    for replacements, min_measure in (
        (DOUBLE_SUFFIXES, 1),
        (DERIVED_SUFFIXES, 1),
        (FINAL_SUFFIXES, 2),
    )
]
_CHAR_CLASSES = bytes(
    ord("v" if chr(code) in "aeiou" else "y" if chr(code) == "y" else "c")
    for code in range(256)
)
_PLURAL = re.compile(r"(?:(?<=ss)es|(?<=i)es|(?<!s)s)\Z")


def stem(word: str) -> str:
    """Return the stem of a lowercase word. Any character other than a, e, i, o, u and y counts as a consonant."""
    if len(word) <= 2:
        return word
    word = _strip_inflection(word)
    for suffixes, replacements, min_measure in _SUFFIX_STEPS:
        if word.endswith(suffixes):
            suffix = next(filter(word.endswith, suffixes))
            base = word.removesuffix(suffix)
            if _measure(base) >= min_measure and (suffix != "ion" or base[-1] in "st"):
                word = base + replacements[suffix]
    if word.endswith("e") and _measure(word[:-1]) > 0 and not _is_short_stem(word[:-1]):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


def _strip_inflection(word: str) -> str:
    """Apply step 1: strip plurals, -ed and -ing, and replace a final y with i."""
    if word.endswith("s"):
        word = _PLURAL.sub("", word)
    if word.endswith("eed"):
        return word[:-1] if _measure(word[:-3]) else word
    if word.endswith(("ed", "ing")):
        base = word[:-2] if word.endswith("ed") else word[:-3]
        if "v" in _consonant_vowel_pattern(base):
            word = _restore_stem_ending(base)
    return (
        word[:-1] + "i"
        if word.endswith("y") and "v" in _consonant_vowel_pattern(word[:-1])
        else word
    )


def _restore_stem_ending(base: str) -> str:
    """Undo spelling changes caused by -ed and -ing: ``hopp`` becomes ``hop``, ``fil`` becomes ``file``."""
    if base[-2:] == base[-1] * 2 and _consonant_vowel_pattern(base).endswith("c"):
        return base if base[-1] in "lsz" else base[:-1]
    return (
        base + "e"
        if base.endswith(("at", "bl", "iz")) or _is_short_stem(base)
        else base
    )


def _consonant_vowel_pattern(word: str) -> str:
    """Map each character to ``c`` or ``v``. A y is a vowel after a consonant, and a consonant otherwise."""
    pattern = word.encode("ascii", "replace").translate(_CHAR_CLASSES).decode()
    if "y" not in pattern:
        return pattern
    char_classes = ["v"]
    for char_class in pattern:
        char_classes.append(
            char_class if char_class != "y" else "c" if char_classes[-1] == "v" else "v"
        )
    return "".join(char_classes[1:])


def _measure(word: str) -> int:
    return _consonant_vowel_pattern(word).count("vc")


def _is_short_stem(word: str) -> bool:
    """Return whether the word has measure 1, ends in consonant-vowel-consonant and does not end in w, x or y."""
    pattern = _consonant_vowel_pattern(word)
    return (
        pattern.endswith("cvc") and pattern.count("vc") == 1 and word[-1] not in "wxy"
    )
