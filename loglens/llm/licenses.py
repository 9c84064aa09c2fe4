"""Licence statements found by ordered signature rules.

Texts are compared as lower-case words.  Each licence has a name pattern and
keywords; together with the forms a statement takes ("licensed under the ...",
"... license", a tagged identifier) they make several hundred patterns.  The
standard notices and licence texts have signatures of their own.  A pattern runs
only where both a keyword of its licence and the words of its form occur, which
spares most texts the patterns.  Detections are taken longest first, then by
priority, and one that lies within another is dropped, so "licensed under CC
BY-NC" does not also count as CC BY.
"""

from __future__ import annotations

import re
from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame

from loglens.llm.common import map_texts, rows_with_text

#: Phrases that always count, with the label they give.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Label | keywords, one of which must occur | pattern of the licence's name, in lower-case words.
LICENSES = """
mit | mit | (?:expat )?mit
mit-0 | mit | mit (?:no attribution|0)
apache-1.1 | apache | apache(?: software)?(?: license)?(?: version)? 1 1
apache-2 | apache | apache(?: software)?(?: license)?(?: version)? v?2(?: 0)?
bsd-0-clause | bsd | (?:0bsd|(?:zero|0) clause bsd|bsd (?:zero|0) clause)
bsd-2-clause | bsd | (?:(?:two|2) clause bsd|bsd (?:two|2) clause|simplified bsd|freebsd)
bsd-3-clause | bsd | (?:(?:three|3) clause bsd|bsd (?:three|3) clause|(?:new|modified|revised) bsd)
bsd-4-clause | bsd | (?:(?:four|4) clause bsd|bsd (?:four|4) clause|original bsd)
gpl-2 | gpl/general public | (?:gnu (?:general public|gpl)(?: license)?|gpl)(?: version)? ?v?2(?: 0)?
gpl-3 | gpl/general public | (?:gnu (?:general public|gpl)(?: license)?|gpl)(?: version)? ?v?3(?: 0)?
lgpl-2.1 | lgpl/lesser/library | (?:gnu (?:lesser|library) general public(?: license)?|(?:gnu )?lgpl)(?: version)? ?v?2(?: [01])?
lgpl-3 | lgpl/lesser | (?:gnu lesser general public(?: license)?|(?:gnu )?lgpl)(?: version)? ?v?3(?: 0)?
agpl-3 | agpl/affero | (?:gnu affero general public(?: license)?|(?:gnu )?agpl)(?: version)? ?v?3(?: 0)?
gpl | gpl/general public | (?:gnu general public|(?:gnu )?gpl)
lgpl | lgpl/lesser/library | (?:gnu (?:lesser|library) general public|(?:gnu )?lgpl)
agpl | agpl/affero | (?:gnu affero general public|(?:gnu )?agpl)
gfdl | documentation | gnu free documentation
mpl-1.1 | mpl/mozilla | (?:mozilla public(?: license)?|mpl)(?: version| v)? ?v?1 1
mpl-2 | mpl/mozilla | (?:mozilla public(?: license)?|mpl)(?: version| v)? ?v?2(?: 0)?
epl-1 | epl/eclipse | (?:eclipse public(?: license)?|epl)(?: version| v)? ?v?1(?: 0)?
epl-2 | epl/eclipse | (?:eclipse public(?: license)?|epl)(?: version| v)? ?v?2(?: 0)?
cddl-1 | cddl/common development | (?:common development and distribution(?: license)?|cddl)(?:(?: version)? 1(?: [01])?)?
eupl-1.2 | eupl/european | (?:european union public(?: license| licence)?|eupl)(?: version)?(?: v?1 2)?
isc | isc | isc
zlib | zlib | zlib(?: libpng)?
boost-1 | boost | boost software(?: license)?(?: version)?(?: 1 0)?
unlicense | unlicense | unlicense
wtfpl | wtfpl | wtfpl
artistic-1 | artistic | (?:perl )?artistic(?: license)?(?: version)? 1(?: 0)?
artistic-2 | artistic | artistic(?: license)?(?: version)? 2(?: 0)?
python-2 | python/psf | (?:python software foundation|psf)(?: license)?(?: version)?(?: 2)?
php-3 | php | php(?: license)?(?: version)? 3(?: 0?1)?
openssl | openssl | openssl
postgresql | postgresql | postgresql
ncsa | ncsa | (?:university of illinois )?ncsa(?: open source)?
ms-pl | microsoft | microsoft public
ofl-1.1 | font | (?:sil )?open font(?: license)?(?: version)?(?: 1 1)?
odbl-1 | open database | (?:open data commons )?open database(?: license)?(?: version)?(?: v?1 0)?
busl-1.1 | business | business source(?: license)?(?: version)?(?: 1 1)?
sspl-1 | server | server side public(?: license)?(?: version)?(?: v?1)?
cc0 | cc/creative | (?:cc ?0|creative commons zero)(?: 1 0)?
cc-by | cc/creative | (?:cc|creative commons) (?:by|attribution)(?: [1-4] [05])?
cc-by-sa | cc/creative | (?:cc|creative commons) (?:by|attribution) (?:sa|share ?alike)(?: [1-4] [05])?
cc-by-nd | cc/creative | (?:cc|creative commons) (?:by|attribution) (?:nd|no ?deriv(?:ative)?s?(?: works)?)(?: [1-4] [05])?
cc-by-nc | cc/creative | (?:cc|creative commons) (?:by|attribution) (?:nc|non ?commercial)(?: [1-4] [05])?
cc-by-nc-sa | cc/creative | (?:cc|creative commons) (?:by|attribution) (?:nc|non ?commercial) (?:sa|share ?alike)(?: [1-4] [05])?
cc-by-nc-nd | cc/creative | (?:cc|creative commons) (?:by|attribution) (?:nc|non ?commercial) (?:nd|no ?deriv(?:ative)?s?)(?: [1-4] [05])?
"""

#: A name right behind "license", and the labels whose names read as ordinary words there ("die License mit ...").
BARE_FORM, ORDINARY_WORDS = r"licen[sc]e {}", ("mit", "cc-by")

#: Kinds of forms, each named by the words of which one must occur in the text.
LICENSE_WORD = "licen"
RELEASED = "released under/distributed under/published under/available under/provided under/shared under"
SUBJECT = "subject to/governed by/permitted by/covered by/in accordance with"

#: Priority, confidence, kind and pattern of the forms a statement takes; {} is the licence's name.
FORMS = [
    (6, 1.0, LICENSE_WORD, r"spdx licen[sc]e identifier {}"),
    (5, 1.0, LICENSE_WORD, r"(?:dual |re)?licen[sc]ed (?:to you )?(?:under|with|by) (?:the )?(?:terms of )?(?:the |an? )?{}(?: international| unported)?(?: public)?(?: licen[sc]e)?"),
    (5, 1.0, RELEASED, r"(?:released|distributed|published|available|provided|redistributed|shared) under (?:the )?(?:terms of )?(?:the |an? )?{}(?: international| unported)?(?: public)?(?: licen[sc]e)?"),
    (4, 0.9, SUBJECT, r"(?:subject to|governed by|permitted by|covered by|in accordance with) (?:the )?(?:terms of )?(?:the )?{}(?: licen[sc]e)?"),
    (4, 0.9, LICENSE_WORD, r"under (?:the )?(?:terms of )?(?:the )?{} licen[sc]e"),
    (3, 0.8, LICENSE_WORD, r"licen[sc]e (?:is|type|name) {}"),
    (3, 0.8, LICENSE_WORD, BARE_FORM),
    (2, 0.7, LICENSE_WORD, r"(?:the )?{} licen[sc]e"),
]

#: Label | keyword | signature of a standard notice or of the licence's own text, in lower-case words.
NOTICES = """
gpl-2 | general public | gnu general public license{gnu} 2(?: 0)?{later}
gpl-3 | general public | gnu general public license{gnu} 3(?: 0)?{later}
lgpl-2.1 | general public | gnu (?:lesser|library) general public license{gnu} 2(?: [01])?{later}
lgpl-3 | general public | gnu lesser general public license{gnu} 3(?: 0)?{later}
agpl-3 | affero | gnu affero general public license{gnu} 3(?: 0)?{later}
mit | hereby granted | {grant} subject to the following conditions
mit-0 | hereby granted | {grant} the software is provided as is
isc | hereby granted | {use} provided that the above copyright notice and this permission notice appear in all copies
bsd-0-clause | hereby granted | {use} the software is provided as is
bsd-2-clause | redistribution and use | {source}
bsd-3-clause | redistribution and use | {source} .{0,1500}?neither the name .{0,300}?endorse or promote products
bsd-4-clause | redistribution and use | {source} .{0,900}?all advertising materials mentioning .{0,900}?endorse or promote products
zlib | held liable | without any express or implied warranty in no event will the authors? be held liable
boost-1 | hereby granted | permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation
unlicense | unencumbered | this is free and unencumbered software released into the public domain
wtfpl | public license | do what the fuck you want to public license
"""
#: Wording that several signatures share.
SHARED = {
    "{gnu}": "(?: as published by the free software foundation)?(?: either)? v(?:ersion)?",
    "{later}": "(?: of the license)?(?: or at your option any later version)?",
    "{grant}": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
               "associated documentation files .{0,400}?furnished to do so",
    "{use}": "permission to use copy modify and or distribute this software for any purpose with or without fee is "
             "hereby granted",
    "{source}": "redistribution and use in source and binary forms with or without modification are permitted "
                "provided that the following conditions are met",
}
#: Labels without a version; they say nothing more where the text also names a version.
UNVERSIONED = ("gpl", "lgpl", "agpl")
#: The words without which no pattern of a kind can match, for every kind of form and notice.
KINDS = {kind: kind.split("/") for kind in [
    *(form[2] for form in FORMS), *(line.split(" | ")[1] for line in NOTICES.strip().splitlines())]}

#: Delimiters become blanks and A-Z lower case; digits, letters and bytes from 0x80 make up words.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
                    for c in range(256))


def _rules() -> list[tuple[list[str], list[tuple[int, float, str, str, re.Pattern]]]]:
    """Compiled patterns by keywords, highest priority first; each with its kind.

    A pattern begins with the blank before its first word, which ``re`` finds much faster
    than a place without a letter before it.
    """
    by_word: dict[str, list] = {}
    for line in LICENSES.strip().splitlines():
        label, keyword, name = line.split(" | ")
        for priority, confidence, kind, form in FORMS:
            if form == BARE_FORM and label in ORDINARY_WORDS:
                continue
            pattern = re.compile(" " + form.replace("{}", f"(?:{name})") + "(?![^ ])")
            by_word.setdefault(keyword, []).append((priority, confidence, label, kind, pattern))
    for line in NOTICES.strip().splitlines():
        label, keyword, notice = line.split(" | ")
        for name, wording in SHARED.items():
            notice = notice.replace(name, wording)
        # Where two signatures cover the same words, the one that asks for more comes first.
        by_word.setdefault(keyword, []).append((8 if label == "bsd-4-clause" else 7, 1.0, label, keyword, re.compile(
            f" {notice}(?![^ ])")))
    return [(word.split("/"), sorted(rules, key=lambda r: -r[0])) for word, rules in by_word.items()]


def find_licenses(text: str, rules) -> list[tuple[int, int, str, float]]:
    """Start, end, label and confidence of the statements in a text of lower-case words.

    Longer detections come first, then higher priorities; what lies within one
    that is already taken is dropped.
    """
    possible = {kind for kind, words in KINDS.items() if any(word in text for word in words)}
    if not possible:
        return []
    found, spaced = [], f" {text}"  # the blank makes up for the one that a match begins with
    for keywords, patterns in rules:
        if any(word in text for word in keywords):
            for priority, confidence, label, kind, pattern in patterns:
                if kind in possible:
                    found += [(-priority, m.start() - m.end(), m.start(), m.end() - 1, label, confidence)
                              for m in pattern.finditer(spaced)]
    kept: list[tuple[int, int, str, float]] = []
    # No kept span lies within another, so in order of their starts their ends rise too, and only the
    # last one that starts early enough can hold a new span.
    starts, ends = [], []
    # Longest first: a longer name is the more specific one, whatever the form around it.
    for _, _, start, end, label, confidence in sorted(found, key=lambda f: (f[1], f[0], f[2:])):
        at = bisect_right(starts, start)
        if not at or ends[at - 1] < end:
            starts.insert(at, start)
            ends.insert(at, end)
            kept.append((start, end, label, confidence))
    plain = {x for x in UNVERSIONED if any(label.startswith(f"{x}-") for _, _, label, _ in kept)}
    return [k for k in kept if k[2] not in plain]


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Find licence statements in every whole text.

    Returns ``doc`` (a struct of the other input columns), ``n_words``,
    ``n_base`` (places where one of ``PHRASES`` stands), ``first_word`` and
    ``last_word`` (smallest and largest word number at which one starts, else
    null), ``base_labels``, ``labels`` (those and the rules' own; distinct,
    sorted, comma-joined), ``score`` (confidence of the surest statement, 0 to 1)
    and ``spans`` (word numbers and label of each statement).  Null and empty
    texts have no words and no labels.
    """
    span = pa.struct([("first", pa.int64()), ("last", pa.int64()), ("label", pa.string())])

    def make():
        rules = _rules()
        phrases = [(phrase, re.compile(f"(?<![^ ])(?={phrase}(?![^ ]))"), label) for phrase, label in PHRASES.items()]

        def scan(texts: list[bytes]) -> list[pa.Array]:
            out = []
            for raw in texts:
                tokens = raw.translate(_WORD_BYTES).split()
                row = [len(tokens), 0, None, None, "", "", 0.0, []]
                flat = b" ".join(tokens).decode("utf-8", "replace")
                places = [(m.start(), label) for phrase, pattern, label in phrases if phrase in flat
                          for m in pattern.finditer(flat)]
                kept = find_licenses(flat, rules)
                if places or kept:
                    blanks = [m.start() for m in re.finditer(" ", flat)]
                    at = lambda offset: bisect_right(blanks, offset)
                    base = {label for _, label in places}
                    starts = [at(p) for p, _ in places]
                    row[1:] = [len(places), min(starts, default=None), max(starts, default=None),
                               ",".join(sorted(base)),
                               ",".join(sorted(base | {k[2] for k in kept})),
                               max([1.0] * bool(base) + [k[3] for k in kept]),
                               [{"first": at(a), "last": at(b - 1), "label": label}
                                for a, b, label, _ in sorted(kept)]]
                out.append(row)
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(span)]
            return [pa.array([r[i] for r in out], kind) for i, kind in enumerate(kinds)]
        return scan

    return map_texts(rows_with_text(docs, text, keep_text=False).drop("row"), make,
                     "n_words long, n_base long, first_word long, last_word long, base_labels string, "
                     "labels string, score double, spans array<struct<first: long, last: long, label: string>>")
