"""Personal data in whole texts: anchors first, then local parsers.

One Aho-Corasick pass finds at-signs, plus signs, digits, URL schemes and the
words that announce a secret or an account.  Only there do small deterministic
parsers widen the anchor to the full value and validate it, so ordinary prose
costs one pass and nothing more.

Kinds of the plain rules (leftmost matches, never overlapping within a kind):
``email``, ``ip`` (four parts up to 255), ``card`` (14 to 19 digits that pass
the Luhn check) and ``phone`` (10 to 15 digits after a plus sign).  Further
spans: ``number``, every valid card number, or the phone number after a plus sign,
inside a longer run of digits that fails as a whole; ``login``, user name and password in a URL; ``secret``,
what follows a word such as "password" or "token", a key in a well-known format,
or a block with a private key; ``account``, a bank account number (IBAN) anywhere,
or an account or social security number after its cue.

Cues match in any case.  A value after a cue must look like a secret, so that
"the password is required" stays: it is quoted, or it has digits, signs or capitals
where a word has none.

Defined cases: a null text has no spans; texts of any length are read whole;
repeated rows are treated each; spans count code points, ends exclusive.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from resultlake.session import ship_package

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "number", "login", "secret", "account")
# Words before a value that people choose, and before one that a program made.
PASSWORD_CUES = ("password", "passwd", "passphrase", "passcode", "pwd")
KEY_CUES = ("token", "secret", *(f"{kind}{gap}key" for kind in ("api", "access", "private", "secret", "auth") for gap in ("_", "-", " ", "")))
ACCOUNT_CUES = ("iban", "ssn", "account")
# Beginnings of keys in well-known formats, and what follows them.
KEY_FORMATS = {
    "AKIA": "[A-Z0-9]{16}", "ASIA": "[A-Z0-9]{16}", "AIza": "[A-Za-z0-9_-]{35}",
    "ghp_": "[A-Za-z0-9]{36,}", "gho_": "[A-Za-z0-9]{36,}", "ghs_": "[A-Za-z0-9]{36,}", "github_pat_": "[A-Za-z0-9_]{22,}", "glpat-": "[A-Za-z0-9_-]{20,}",
    "xoxb-": "[A-Za-z0-9-]{20,}", "xoxp-": "[A-Za-z0-9-]{20,}", "sk-": "[A-Za-z0-9_-]{20,}", "sk_live_": "[A-Za-z0-9]{16,}",
    "eyJ": r"[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]*",
}
# Letters and digits of a bank account number (IBAN) by country.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
IBAN_LENGTHS = {country: length for length, countries in IBAN_COUNTRIES.items() for country in countries.split()}
# Digits of the longest card number.
MAX_DIGITS = 19
SPANS = "array<struct<kind:string,start:int,end:int>>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_DIGITS = re.compile(r"[0-9]++")
_ADDRESS = re.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_GROUP = re.compile(r"[^ -]+")
_LOGIN = re.compile(r"[^\s/?#@:]+:[^\s/?#@]+(?=@)")
_ASSIGNED = re.compile(r"""["'`]?\s{0,4}(?:(?:is|was)\s{1,4}|[:=][=>]?\s{0,4})(?:(["'`])([^\s"'`]{4,}+)\1|["'`]?([^\s"'`<>,;]{4,}+))""", re.I)
_BEARER = re.compile(r"\s{1,4}([A-Za-z0-9._~+/=-]{16,}+)")
_KEY_BLOCK = re.compile(r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----.*?(?:-----END [A-Z ]{0,40}PRIVATE KEY-----|\Z)", re.S)
_FORMATS = {start.lower(): re.compile(start + rest) for start, rest in KEY_FORMATS.items()}
_LINK = re.compile(r"[\s:#]{0,4}(?:(?:is|was)\s{1,4})?", re.I)
_ACCOUNT = re.compile(r"(?:\s?(?:number|no\.?|nr\.?|#))?(?:\s{1,4}(?:is|was))?[\s:#]{1,4}([0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{7,17})(?![0-9-])", re.I)


def _automaton():
    """Finds (kind, length) of anchors in lower-cased text."""
    import ahocorasick

    found = ahocorasick.Automaton()
    words = {"@": "at", "+": "plus", "://": "scheme", "bearer": "bearer", "-----begin ": "block"} | dict.fromkeys("0123456789", "digit")
    words |= dict.fromkeys(PASSWORD_CUES, "password") | dict.fromkeys(KEY_CUES, "key") | dict.fromkeys(ACCOUNT_CUES, "account") | dict.fromkeys(_FORMATS, "format")
    for word, kind in words.items():
        found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def _lowered(text: str) -> str:
    """The text in lower case, every character in its place."""
    lower = text.lower()
    return lower if len(lower) == len(text) else "".join(c.lower() if c < "\x80" else c for c in text)


def _assigned(text: str, at: int, chosen: bool) -> tuple[int, int] | None:
    """The secret given to a word that ends before ``at``; one that people have chosen may be shorter."""
    if not (match := _ASSIGNED.match(text, at)):
        return None
    if match[2]:
        return match.span(2)
    value = match[3].rstrip(".:)]}")
    letters = any(map(str.isalpha, value))
    digits = any(map(str.isdigit, value))
    if chosen:
        like = digits or any(c in "@#$%^&*!?+=~|" for c in value[:-1])
        like = like and len(value) >= 4
    else:
        like = digits and (len(value) >= 6 if letters else len(value) >= 8)
    mixed = len(value) >= 12 and re.search("[a-z][A-Z]", value) and re.search("[A-Z][a-z]?[A-Z]", value)
    return (match.start(3), match.start(3) + len(value)) if like or mixed else None


def _luhn(digits: str) -> bool:
    doubled = (int(d) * (2 - (i % 2 == 0)) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _is_card(digits: str) -> bool:
    return 14 <= len(digits) <= MAX_DIGITS and _luhn(digits)


def _iban_at(text: str, at: int) -> tuple[int, int] | None:
    """The bank account number that begins at ``at``, in groups or not; its country fixes its length."""
    length = IBAN_LENGTHS.get(text[at : at + 2].upper())
    if not length:
        return None
    code, end = "", at
    while len(code) < length:
        if text[end : end + 1] == " " and text[end - 1] != " ":
            end += 1
        c = text[end : end + 1]
        if not (c.isascii() and c.isalnum()):
            return None
        code += c
        end += 1
    if not code[2:4].isdigit() or int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 != 1:
        return None
    return at, end


def _only_digits(value: str) -> str:
    return "".join(c for c in value if "0" <= c <= "9")


def _within(text: str, start: int, end: int, valid) -> list[tuple[int, int]]:
    """Runs of parts, separated by spaces or hyphens, whose digits are ``valid``; no valid run keeps a part outside them."""
    parts = [(*m.span(), digits) for m in _GROUP.finditer(text, start, end) if (digits := _only_digits(m[0]))]
    runs: list[range] = []  # by first part, the longest first
    for i in range(len(parts)):
        digits, own = "", []
        for j in range(i, len(parts)):
            digits += parts[j][2]
            if len(digits) > MAX_DIGITS:
                break
            if valid(digits):
                own.append(range(i, j + 1))
        runs += reversed(own)
    found, covered, free = [], set(), 0
    for run in runs:
        if run.start >= free:
            found.append(run)
            covered.update(run)
            free = run.stop
    for run in runs:  # a run valid by chance may have taken the first parts of a number
        if not covered.issuperset(run):
            found.append(run)
            covered.update(run)
    return [(parts[run.start][0], parts[run.stop - 1][1]) for run in found]


def find_spans(text: str | None, automaton) -> list[tuple[str, int, int]]:
    """(kind, start, end) of everything private in one text, by start and then kind."""
    spans: list[tuple[str, int, int]] = []
    if not text:
        return spans
    free = dict.fromkeys(("email", "ip", "card", "phone", "block"), 0)  # where the next match of a kind may begin
    for at, (cue, length) in automaton.iter(_lowered(text)):
        if cue == "digit":
            # Two letters before two digits may begin a bank account number.
            if at > 1 and text[at - 2 : at].isalpha() and not text[at - 3 : at - 2].isalnum() and (span := _iban_at(text, at - 2)):
                if not text[span[1] : span[1] + 1].isalnum():
                    spans.append(("account", *span))
            if at >= free["ip"]:
                match = _ADDRESS.match(text, at)
                free["ip"] = match.end() if match else _DIGITS.match(text, at).end()
                if match and all(len(part.lstrip("0")) < 4 and int(part) <= 255 for part in match.groups()):
                    spans.append(("ip", at, match.end()))
            if at >= free["card"]:
                match = _NUMBER.match(text, at)
                free["card"] = match.end() if match else at + 1
                if match and _is_card(_only_digits(match[0])):
                    spans.append(("card", at, match.end()))
                elif match and len(match[0]) > 14:
                    spans += [("number", *inner) for inner in _within(text, at, match.end(), _is_card)]
        elif cue == "at":
            start = at
            while start > free["email"] and text[start - 1] in _LOCAL:
                start -= 1
            domain = _DOMAIN.match(text, at + 1)
            if start < at and domain:
                spans.append(("email", start, domain.end()))
                free["email"] = domain.end()
        elif cue == "plus":
            match = _PHONE.match(text, at) if at >= free["phone"] else None
            if match:
                free["phone"] = match.end()
                count = len(_only_digits(match[0]))
                if 10 <= count <= 15:
                    spans.append(("phone", at, match.end()))
                elif count > 15:
                    # Only the first follows the plus sign.
                    spans += [("number", *inner) for inner in _within(text, at, match.end(), lambda d: 10 <= len(d) <= 15)[:1]]
        elif cue == "scheme":
            if match := _LOGIN.match(text, at + 1):
                spans.append(("login", *match.span()))
        elif cue in ("password", "key"):
            if span := _assigned(text, at + 1, cue == "password"):
                spans.append(("secret", *span))
        elif cue == "bearer":
            if (match := _BEARER.match(text, at + 1)) and any(map(str.isdigit, match[1])):
                spans.append(("secret", *match.span(1)))
        elif cue == "block":
            if at >= free["block"] and (match := _KEY_BLOCK.match(text, at + 1 - length)):
                spans.append(("secret", *match.span()))
                free["block"] = match.end()
        elif cue == "format":
            start = at + 1 - length
            if not text[start - 1 : start].isalnum() and (match := _FORMATS[text[start : at + 1].lower()].match(text, start)):
                spans.append(("secret", *match.span()))
        elif span := _iban_at(text, _LINK.match(text, at + 1).end()):
            spans.append(("account", *span))
        elif match := _ACCOUNT.match(text, at + 1):
            spans.append(("account", *match.span(1)))
    return sorted(set(spans), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def mask(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    if not spans:
        return text
    out, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def private_spans(text: Column) -> Column:
    """All spans of a text column, as an array of (kind, start, end)."""
    ship_package()

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        automaton = _automaton()
        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find_spans(t, automaton)] for t in texts], dtype=object)

    return spans(text)


def masked(text: Column) -> Column:
    """A text column with its private data masked; null stays null."""
    ship_package()

    @F.pandas_udf("string")
    def without_private(texts: pd.Series) -> pd.Series:
        automaton = _automaton()
        return pd.Series([mask(t, find_spans(t, automaton)) for t in texts], dtype=object)

    return without_private(text)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def document_private_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """Counts, positions and a digest of the personal data in every document."""
    documents = spark.read.parquet(f"{input_dir}/documents.parquet")
    found = documents.select("doc_id", private_spans(F.col("text")).alias("found"))
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *(_count(F.col("found"), kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(_joined(base), 256).alias("base_sha256"),
        _joined(F.col("found")).alias("spans"),
    )


def mask_documents(documents: DataFrame, text: str = "text", length: str = "n_chars") -> DataFrame:
    """The documents with private data masked and, where they have it, the length column brought up to date."""
    result = documents.withColumn(text, masked(F.col(text)))
    if length in documents.columns:
        result = result.withColumn(length, F.length(text).cast(documents.schema[length].dataType))
    return result.select(*(F.col(f"`{c}`") for c in documents.columns))
