"""Licences that a text names instead of quoting: notices, SPDX tags and the titles of full texts."""

from __future__ import annotations

import re
from collections.abc import Iterator

#: What may stand between two words of a notice, with line breaks, comment signs, quotes and links.
_GAP = r"""(?:[\s,:*#/"'“”‘’()\[\]-]+)"""


def _pattern(words: str) -> re.Pattern:
    """A pattern in which each space stands for any gap between words."""
    return re.compile(words.replace(" ", _GAP), re.I)


_VERSION = r"(?: ?(?:version|v\.?)? ?(?P<version>[1-4](?:\.[0-9])?)(?![0-9]))?"
_LATER = r"(?P<later>\+| or (?:at your option )?(?:any )?(?:later|newer)| (?:and|or) above)?"
_PUBLISHED = r"(?: as published by the free software foundation;?(?: either)?)?"
#: Each name with its SPDX form; the first that fits counts.
_NAMES = [
    (_pattern(words), form)
    for words, form in (
        (rf"(?:gnu )?(?P<kind>lesser |library |affero )?general public licen[sc]e(?: [al]?gpl)?{_VERSION}(?: of the licen[sc]e)?{_PUBLISHED}".replace("(?P<version>", "(?P<first>")
         + rf"{_VERSION}(?: of the (?:gnu )?(?:licen[sc]e|[al]?gpl))?{_LATER}", "GPL"),
        (rf"(?:gnu )?(?P<kind>[al]?)gpl{_VERSION}{_LATER}(?![a-z])", "GPL"),
        (rf"apache(?: software)?(?: public)?(?: licen[sc]e)?{_VERSION}(?![a-z])", "Apache-{2.0}"),
        (r"(?:mit|expat|x11)(?: x11| expat)?(?![a-z])", "MIT"),
        (r"(?:bsd 3 clause|(?:3|three) clause bsd|(?:new|revised|modified) bsd)", "BSD-3-Clause"),
        (r"(?:bsd 2 clause|(?:2|two) clause bsd|(?:simplified|freebsd) bsd)", "BSD-2-Clause"),
        (r"(?:bsd 0 clause|0bsd|(?:0|zero) clause bsd)", "0BSD"),
        (r"isc(?![a-z])", "ISC"),
        (rf"(?:mozilla public licen[sc]e|mpl){_VERSION}", "MPL-{2.0}"),
        (rf"(?:eclipse public licen[sc]e|epl){_VERSION}", "EPL-{2.0}"),
        (r"(?:cc0|creative commons zero)(?: 1\.0)?", "CC0-1.0"),
        (rf"(?:cc by|creative commons attribution)(?P<terms>(?: (?:nc|sa|nd|non ?commercial|share ?alike|no ?deriv(?:ative)?s))*)(?![a-z]){_VERSION}", "CC-BY"),
        (r"(?:the )?unlicense", "Unlicense"),
        (r"zlib(?: libpng)?(?![a-z])", "Zlib"),
        (r"(?:boost software licen[sc]e|bsl 1\.0)", "BSL-1.0"),
        (rf"artistic licen[sc]e{_VERSION}", "Artistic-{2.0}"),
        (rf"(?:european union public licen[sc]e|eupl){_VERSION}", "EUPL-{1.2}"),
        (r"postgresql(?![a-z])", "PostgreSQL"),
    )
]
_LEAD = _pattern(
    r"(?:\b(?:(?:licen[sc]ed|released|distributed?|published|available|provided|shared|offered|covered|modify it|redistribute it)(?: to you)? (?:under|by)"
    r"|under the terms(?: and conditions)? of|licen[sc]e:)(?: the terms(?: and conditions)? of)?)(?: either(?: of)?)?(?: the| an?)? (?=[a-z0-9])"
)
_AND = _pattern(r"(?: licen[sc]e)?(?: and| or|/) (?:the )?")
_TAG = re.compile(r"SPDX-License-Identifier:[ \t]*([\w.+() \t-]+)")
_TAG_NAME = re.compile(r"(?:WITH\s+[\w.-]+|AND|OR)(?![\w.+-])|([\w.+-]*\w\+?)", re.I)
#: Full texts: title, last words (which follow any notice that the text offers as an example), and a known
#: sentence that must stand between them.
_FULL = [
    (_pattern(title), _pattern(last), _pattern(known), name)
    for title, last, known, name in (
        (r"apache license version 2\.0 january 2004", r"limitations under the license",
         r"each contributor hereby grants to you a perpetual worldwide", "Apache-2.0"),
        (r"gnu general public license version 3 29 june 2007", r"why not lgpl",
         r"the gnu general public license is a free copyleft license for software and other kinds of works", "GPL-3.0-only"),
        (r"gnu general public license version 2 june 1991", r"public license instead of this license",
         r"the licenses for most software are designed to take away your freedom to share and change it", "GPL-2.0-only"),
        (r"gnu general public license version 1 february 1989", r"that's all there is to it",
         r"the license agreements of most software companies try to keep users at the mercy of those companies", "GPL-1.0-only"),
        (r"gnu library general public license version 2 june 1991", r"that's all there is to it",
         r"the licenses for most software are designed to take away your freedom to share and change it", "LGPL-2.0-only"),
        (r"gnu free documentation license version 1\.2 november 2002", r"to permit their use in free software",
         r"the purpose of this license is to make a manual textbook or other functional and useful document", "GFDL-1.2-only"),
        (r"gnu free documentation license version 1\.3 3 november 2008", r"to permit their use in free software",
         r"the purpose of this license is to make a manual textbook or other functional and useful document", "GFDL-1.3-only"),
        (r"mozilla public license version 1\.1\s+[-=]*\s*1\. definitions", r"code for your modifications",
         r"the initial developer hereby grants you a world wide royalty free non exclusive license", "MPL-1.1"),
        (r"gnu lesser general public license version 3 29 june 2007", r"choose that version for the library",
         r"this version of the gnu lesser general public license incorporates the terms and conditions of version 3", "LGPL-3.0-only"),
        (r"gnu lesser general public license version 2\.1 february 1999", r"that's all there is to it",
         r"the licenses for most software are designed to take away your freedom to share and change it", "LGPL-2.1-only"),
        (r"gnu affero general public license version 3 19 november 2007", r"follow the gnu agpl",
         r"the gnu affero general public license is a free copyleft license for software and other kinds of works", "AGPL-3.0-only"),
        (r"mozilla public license version 2\.0\s+=*\s*1\. definitions", r"incompatible with secondary licenses as defined by the mozilla public license v\. 2\.0",
         r"each contributor hereby grants you a world wide royalty free non exclusive license", "MPL-2.0"),
        (r"cc0 1\.0 universal", r"with respect to this cc0 or use of the work",
         r"the laws of most jurisdictions throughout the world automatically confer exclusive copyright and related rights", "CC0-1.0"),
        (r"attribution 4\.0 international", r"may be contacted at creativecommons\.org",
         r"by exercising the licensed rights defined below you accept and agree to be bound by the terms and conditions", "CC-BY-4.0"),
        (r"attribution sharealike 4\.0 international", r"may be contacted at creativecommons\.org",
         r"by exercising the licensed rights defined below you accept and agree to be bound by the terms and conditions", "CC-BY-SA-4.0"),
    )
]
_LINE_START = re.compile(r"[\s*#/;=_-]*(?:the |creative commons )?", re.I)
_OLDEST = {"": "1.0", "L": "2.0", "A": "1.0"}


def _spdx(form: str, m: re.Match) -> str:
    parts = m.groupdict()
    version = parts.get("version") or parts.get("first")
    full = version and (version if "." in version else f"{version}.0")
    if form == "GPL":
        kind = (parts["kind"] or "")[:1].upper()
        # Without a version any published one may be chosen.
        return f"{kind}GPL-{full or _OLDEST[kind]}-{'or-later' if parts['later'] or not full else 'only'}"
    if form == "CC-BY":
        terms = re.sub(r"[\W_]", "", parts["terms"].lower())
        marks = [mark for mark, word in (("NC", "nc|noncommercial"), ("SA", "sa|sharealike"), ("ND", "nd|noderiv")) if re.search(word, terms)]
        return "-".join(["CC-BY", *marks, full or "4.0"])
    return re.sub(r"\{(.*)\}", lambda usual: full or usual[1], form)


def full_texts(text: str) -> Iterator[tuple[str, int, int]]:
    """Full licence texts, as SPDX name, start and end. A title counts where it begins a line. What follows belongs to it
    up to the last words only if the licence's known sentence comes between; else the title stands alone."""
    for title, last, known, name in _FULL:
        at, whole = 0, True
        while m := title.search(text, at):
            at = m.end()
            if not _LINE_START.fullmatch(text, text.rfind("\n", 0, m.start()) + 1, m.start()):
                continue
            sentence = known.search(text, at) if whole else None
            end = last.search(text, sentence.end()) if sentence else None
            following = title.search(text, at) if end else None
            whole = end is not None
            if end and not (following and following.start() < sentence.start()):
                at = end.end()
            yield name, m.start(), at


def named(text: str) -> Iterator[tuple[str, int, int]]:
    """Licences in tags and notices, as SPDX name, start and end. A notice may name several."""
    for tag in _TAG.finditer(text):
        yield from ((m[1], *m.span(1)) for m in _TAG_NAME.finditer(text, *tag.span(1)) if m[1])
    for lead in _LEAD.finditer(text):
        start, at = lead.span()
        while hit := next(((m, form) for name, form in _NAMES if (m := name.match(text, at))), None):
            m, form = hit
            yield _spdx(form, m), start, m.end()
            if not (more := _AND.match(text, m.end())):
                break
            start = at = more.end()
