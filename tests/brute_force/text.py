"""Reference text normalization and string similarity, character by character without regexes."""

import unicodedata
from collections import Counter
from itertools import groupby

import numpy as np

from samefirm.functions import word_lists

VOWELS = set("aeiou")
FRONT_VOWELS = set("eiy")


def nfkc(text):
    return unicodedata.normalize("NFKC", text or "")


def clean(text):
    replacements = {"&": " and "} | dict.fromkeys(".,;:'\"/\\()[]{}-", " ")
    return " ".join(
        "".join(replacements.get(char, char) for char in nfkc(text).lower()).split()
    )


def is_word_char(char):
    return char != "" and (char == "_" or unicodedata.category(char)[0] in "LN")


def words(text):
    return ["".join(run) for is_word, run in groupby(text, is_word_char) if is_word]


def rewrite(text, rules):
    for term, replacement in rules:
        if not term or term not in text:
            continue
        parts, pos = [], 0
        while pos < len(text):
            end = pos + len(term)
            has_adjacent_word_char = is_word_char(text[:pos][-1:]) or is_word_char(
                text[end : end + 1]
            )
            if text[pos:end] == term and not has_adjacent_word_char:
                parts.append(replacement or "")
                pos = end
            else:
                parts.append(text[pos])
                pos += 1
        text = "".join(parts)
    return " ".join(text.split())


def core_name(name):
    for suffix in word_lists.LEGAL_SUFFIXES:
        stripped = name.removesuffix(suffix)
        if stripped != name and not is_word_char(stripped[-1:]):
            name = stripped.strip()
    return name


def _next_phonetic_code(prev_letter, rest):
    """Return the Metaphone code for the start of ``rest`` and the number of letters consumed."""
    letter, next_letter = rest[0], rest[1:2]
    rules = [
        (letter == next_letter and letter != "c", "", 1),
        (letter in VOWELS and not prev_letter, letter.upper(), 1),
        (rest == "b" and prev_letter == "m", "", 1),
        (rest.startswith("ch"), "X", 2),
        (rest.startswith("cia"), "X", 1),
        (letter == "c" and next_letter in FRONT_VOWELS, "S", 2),
        (letter == "c", "K", 1),
        (rest[:2] == "dg" and rest[2:3] in FRONT_VOWELS, "J", 3),
        (letter == "d", "T", 1),
        (letter == "g" and next_letter in FRONT_VOWELS, "J", 1),
        (rest[:2] == "gh" and len(rest) > 2 and rest[2] not in VOWELS, "", 2),
        (rest == "gn", "", 2),
        (letter == "g", "K", 1),
        (letter == "h" and prev_letter in VOWELS and next_letter not in VOWELS, "", 1),
        (letter == "k" and prev_letter == "c", "", 1),
        (rest.startswith("ph"), "F", 2),
        (letter == "q", "K", 1),
        (rest.startswith("sh"), "X", 2),
        (rest.startswith(("sio", "sia", "tio", "tia")), "X", 1),
        (rest.startswith("th"), "0", 2),
        (rest.startswith("tch"), "", 1),
        (letter == "v", "F", 1),
        (rest.startswith("wh") and not prev_letter, "W", 2),
        (letter in "wy" and next_letter not in VOWELS, "", 1),
        (rest.startswith(("xh", "xio", "xia")) and not prev_letter, "X", 1),
        (letter == "x", "KS" if prev_letter else "S", 1),
        (letter == "z", "S", 1),
        (letter in "bfhjklmnprstwy", letter.upper(), 1),
    ]
    return next(
        ((code, n_consumed) for applies, code, n_consumed in rules if applies), ("", 1)
    )


def metaphone(token):
    token = unicodedata.normalize("NFKD", token)
    if token[:2] in ("kn", "gn", "pn", "wr", "ae"):
        token = token[1:]
    code, pos = "", 0
    while pos < len(token):
        next_code, n_consumed = _next_phonetic_code(token[:pos][-1:], token[pos:])
        code, pos = code + next_code, pos + n_consumed
    return code


def soundex(token):
    digits = dict(zip("abcdefghijklmnopqrstuvwxyz", "0123012 02245501262301 202"))
    letters = [char for char in token if char in digits]
    if not letters:
        return ""
    encoded = digits[letters[0]] + "".join(
        digits[char] for char in letters[1:]
    ).replace(" ", "")
    rest = "".join(digit for digit, _ in groupby(encoded))[1:].replace("0", "")
    return f"{letters[0].upper()}{rest}000"[:4]


def postal_code(address, country):
    lengths = {"india": [6], "united states": [5], "france": [5]}.get(
        country, [4, 5, 6]
    )
    return next(
        (w for w in words(nfkc(address)) if w.isdecimal() and len(w) in lengths), None
    )


def state(address, country):
    text = nfkc(address)
    matches = []
    if country == "united states":
        matches = [
            word for word in words(text.upper()) if word in word_lists.US_STATE_CODES
        ]
    elif country == "india":
        text = text.lower()
        matches = sorted(
            (name for name in word_lists.INDIAN_STATES if name in text), key=text.index
        )
    return matches[0] if matches else None


def normalized_fields(name, address, country, phonetic_encoder=metaphone):
    country_norm = (
        word_lists.COUNTRY_ALIASES.get(clean(country), clean(country)) or "__unknown__"
    )
    name_core = core_name(clean(name))
    name_canon = rewrite(clean(name), word_lists.LEGAL_ABBREVIATIONS.items())
    addr_norm = rewrite(clean(address), word_lists.ADDRESS_ABBREVIATIONS.items())
    long_tokens = [token for token in name_core.split() if token[1:]]
    phonetic_key = " ".join(map(phonetic_encoder, long_tokens[:3]))
    return {
        "country_norm": country_norm,
        "name_core": name_core,
        "name_canon": name_canon,
        "addr_norm": addr_norm,
        "sorted_key": " ".join(sorted(long_tokens)[:3]),
        "phonetic_key": phonetic_key if phonetic_key.strip() else "",
        "postal_code": postal_code(address, country_norm),
        "state": state(address, country_norm),
        "match_text": f"{name_canon} {addr_norm}".strip(),
    }


def grams(text, sizes=(2, 3, 4)):
    padded = [f" {token} " for token in text.split()]
    return Counter(
        p[i : i + n] for p in padded for n in sizes for i in range(len(p) - n + 1)
    )


def jaro_winkler(a, b):
    match_window = max(0, max(len(a), len(b)) // 2 - 1)
    matched_b_indices, matched_a_chars = set(), []
    for i, char in enumerate(a):
        for j in range(max(0, i - match_window), min(len(b), i + match_window + 1)):
            if b[j] == char and j not in matched_b_indices:
                matched_b_indices.add(j)
                matched_a_chars.append(char)
                break
    m = len(matched_b_indices)
    if m == 0:
        return 0.0
    transpositions = (
        sum(char != b[j] for char, j in zip(matched_a_chars, sorted(matched_b_indices)))
        // 2
    )
    jaro = (m / len(a) + m / len(b) + (m - transpositions) / m) / 3
    prefix_len = max(n for n in range(min(4, len(a), len(b)) + 1) if a[:n] == b[:n])
    return jaro + 0.1 * prefix_len * (1 - jaro) if round(jaro, 9) > 0.7 else jaro


def edit_similarity(a, b):
    shorter, longer = sorted((a, b), key=len)
    code_points = np.array([ord(char) for char in longer])
    costs = positions = np.arange(len(longer) + 1)
    for i, char in enumerate(shorter, 1):
        costs = np.append(
            i, np.minimum(costs[1:] + 1, costs[:-1] + (code_points != ord(char)))
        )
        costs = np.minimum.accumulate(costs - positions) + positions
    return 1 - int(costs[-1]) / len(longer) if shorter else 0.0


def jaccard(a, b):
    token_counts = Counter([*set(a.split()), *set(b.split())])
    return list(token_counts.values()).count(2) / max(1, len(token_counts))
