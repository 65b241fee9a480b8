"""Signature rules that recognise software, content and data licenses in running text.

Every rule is a regular expression over the words of a text, in lower case and
joined by single spaces, so punctuation and line breaks never matter:
``Apache-2.0`` reads ``apache 2 0``.  Its first word is plain text; a scan looks
for that keyword first and tries the expression only where it stands, so rules
start at a word that is rare in other texts.

Rules are ordered in tiers, the strongest evidence first.  Where two detections
overlap and one contains the other, the tiers decide (see ``license_scan``).
"""

from __future__ import annotations

import re
from typing import NamedTuple


class Rule(NamedTuple):
    """One signature: where ``pattern`` matches, the text names license ``label``."""

    label: str
    tier: int
    pattern: str

    @property
    def keyword(self) -> str:
        """The literal word that the pattern starts with."""
        return re.match("[a-z0-9]+", self.pattern).group()


#: Tiers, and how sure a text's license is when the tier is the strongest one found.
PASSAGE, TAG, VERSION, NAME = 1, 2, 3, 4
CERTAINTY = {PASSAGE: 1.0, TAG: 0.95, VERSION: 0.9, NAME: 0.6}

#: Sentences that only the license itself, or the notice that it prescribes, contains.
PASSAGES = {
    "mit": ("permission is hereby granted free of charge to any person obtaining a copy of this software and",
            "permission notice shall be included in all copies or substantial portions"),
    "isc": ("permission to use copy modify and or distribute this software for any purpose with or without fee",),
    "0bsd": ("permission to use copy modify and or distribute this software for any purpose with or without fee is "
             "hereby granted the software is provided",),
    "bsd": ("redistribution and use in source and binary forms with or without modification are permitted",
            "redistributions of source code must retain the above copyright notice",
            "redistributions in binary form must reproduce the above copyright notice"),
    "bsd-3-clause": ("contributors may be used to endorse or promote products derived from this software",),
    "bsd-4-clause": ("advertising materials mentioning features or use of this software must display",),
    "apache-2.0": ("licensed under the apache license version 2 0 the license you may not use this file except",
                   "applicable law or agreed to in writing software distributed under the license is distributed",
                   "contributor hereby grants to you a perpetual worldwide non exclusive"),
    "gpl": ("redistribute it and or modify it under the terms of the gnu general public license",
            "received a copy of the gnu general public license"),
    "lgpl": ("redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license",
             "received a copy of the gnu (?:lesser|library) general public license"),
    "agpl": ("received a copy of the gnu affero general public license",),
    "mpl-2.0": ("source code form is subject to the terms of the mozilla public license v 2 0",),
    "mpl-1.1": ("contents of this file are subject to the mozilla public license version 1 1",),
    "epl-2.0": ("accompanying materials are made available under the terms of the eclipse public "
                "license (?:v ?)?2 0",),
    "epl-1.0": ("accompanying materials are made available under the terms of the eclipse public "
                "license (?:v ?)?1 0",),
    "cddl-1.0": ("contents of this file are subject to the terms of the common development and distribution",),
    "bsl-1.0": ("permission is hereby granted free of charge to any person or organization obtaining a copy of the "
                "software",
                "distributed under the boost software license version 1 0"),
    "unlicense": ("unencumbered software released into the public domain",
                  "anyone is free to copy modify publish use compile sell or distribute this software"),
    "zlib": ("express or implied warranty in no event will the authors be held liable",
             "altered source versions must be plainly marked as such"),
    "wtfpl": ("verbatim or modified copies of this license document and changing it is allowed as long as the name",),
    "cc0-1.0": ("waived all copyright and related or neighboring rights",),
    "ofl-1.1": ("font software is licensed under the sil open font license",),
    "postgresql": ("permission to use copy modify and distribute this software and its documentation for any purpose "
                   "without fee and without a written agreement",),
    "proprietary": ("unauthorized copying of this file via any medium is strictly prohibited",
                    "publication may be reproduced",
                    "confidential and proprietary information"),
}

#: Names with a version, and the short forms that people write for them.
VERSIONS = {
    "apache-1.1": ("apache (?:software )?license (?:version |v ?)?1 1", "apache 1 1", "asl 1 1"),
    "apache-2.0": ("apache (?:software )?license (?:version |v ?)?2(?: 0)?", "apache 2 0", "apache v2(?: 0)?", "asl 2 0",
                   "apache org licenses license 2 0"),
    "gpl-1.0": ("gnu general public license (?:version |v ?)?1(?: 0)?", "gpl (?:version |v ?)?1(?: 0)?", "gplv1"),
    "gpl-2.0": ("gnu general public license (?:as published by the free software foundation )?(?:either )?"
                "(?:version |v ?)?2(?: 0)?", "gpl (?:version |v ?)?2(?: 0)?", "gplv2", "gnu gpl (?:version |v ?)?2(?: 0)?"),
    "gpl-3.0": ("gnu general public license (?:as published by the free software foundation )?(?:either )?"
                "(?:version |v ?)?3(?: 0)?", "gpl (?:version |v ?)?3(?: 0)?", "gplv3", "gnu gpl (?:version |v ?)?3(?: 0)?"),
    "lgpl-2.0": ("gnu library general public license (?:version |v ?)?2(?: 0)?", "lgpl (?:version |v ?)?2 0"),
    "lgpl-2.1": ("gnu lesser general public license (?:version |v ?)?2 1", "lgpl (?:version |v ?)?2 1", "lgplv2 1"),
    "lgpl-3.0": ("gnu lesser general public license (?:version |v ?)?3(?: 0)?", "lgpl (?:version |v ?)?3(?: 0)?", "lgplv3"),
    "agpl-3.0": ("gnu affero general public license (?:version |v ?)?3(?: 0)?", "agpl (?:version |v ?)?3(?: 0)?", "agplv3",
                 "affero general public license (?:version |v ?)?3(?: 0)?"),
    "gfdl-1.2": ("gnu free documentation license (?:version |v ?)?1 2", "gfdl 1 2"),
    "gfdl-1.3": ("gnu free documentation license (?:version |v ?)?1 3", "gfdl 1 3"),
    "bsd-2-clause": ("bsd 2 clause", "bsd two clause", "simplified bsd", "freebsd license", "2 clause bsd", "two clause bsd"),
    "bsd-3-clause": ("bsd 3 clause", "bsd three clause", "modified bsd", "new bsd", "revised bsd", "3 clause bsd",
                     "three clause bsd"),
    "bsd-4-clause": ("bsd 4 clause", "original bsd license", "4 clause bsd", "four clause bsd"),
    "mpl-1.0": ("mozilla public license (?:version |v ?)?1 0", "mpl 1 0"),
    "mpl-1.1": ("mozilla public license (?:version |v ?)?1 1", "mpl 1 1"),
    "mpl-2.0": ("mozilla public license (?:version |v ?)?2(?: 0)?", "mpl (?:v ?)?2 0", "mplv2"),
    "epl-1.0": ("eclipse public license (?:version |v ?)?1 0", "epl (?:v ?)?1 0"),
    "epl-2.0": ("eclipse public license (?:version |v ?)?2(?: 0)?", "epl (?:v ?)?2 0"),
    "eupl-1.1": ("european union public licen[cs]e (?:version |v ?)?1 1", "eupl (?:v ?)?1 1"),
    "eupl-1.2": ("european union public licen[cs]e (?:version |v ?)?1 2", "eupl (?:v ?)?1 2"),
    "cddl-1.0": ("common development and distribution license (?:version |v ?)?1 0", "cddl (?:v ?)?1 0"),
    "cddl-1.1": ("common development and distribution license (?:version |v ?)?1 1", "cddl (?:v ?)?1 1"),
    "artistic-1.0": ("artistic license (?:version |v ?)?1 0", "artistic 1 0"),
    "artistic-2.0": ("artistic license (?:version |v ?)?2 0", "artistic 2 0"),
    "afl-3.0": ("academic free license (?:version |v ?)?3 0", "afl 3 0"),
    "osl-3.0": ("open software license (?:version |v ?)?3 0", "osl 3 0"),
    "bsl-1.0": ("boost software license (?:version |v ?)?1 0", "bsl 1 0"),
    "busl-1.1": ("business source license (?:version |v ?)?1 1", "busl 1 1"),
    "ofl-1.1": ("sil open font license (?:version |v ?)?1 1", "ofl 1 1"),
    "odbl-1.0": ("open database license (?:version |v ?)?1 0", "odbl 1 0"),
    "odc-by-1.0": ("open data commons attribution license(?: (?:version |v ?)?1 0)?", "odc by(?: 1 0)?"),
    "pddl-1.0": ("open data commons public domain dedication and license", "pddl(?: 1 0)?"),
    "cdla-permissive-2.0": ("community data license agreement permissive (?:version |v ?)?2 0", "cdla permissive 2 0"),
    "cdla-sharing-1.0": ("community data license agreement sharing (?:version |v ?)?1 0", "cdla sharing 1 0"),
    "ogl-uk-3.0": ("open government licen[cs]e (?:version |v ?)?3 0", "ogl (?:v ?)?3 0"),
    "ms-pl": ("microsoft public license", "ms pl"),
    "ms-rl": ("microsoft reciprocal license", "ms rl"),
    "sspl-1.0": ("server side public license(?: (?:version |v ?)?1(?: 0)?)?", "sspl(?: (?:v ?)?1(?: 0)?)?"),
    "elastic-2.0": ("elastic license (?:version |v ?)?2 0", "elv2"),
    "openrail": ("openrail(?: m)?", "open rail m", "responsible ai license"),
    "cc0-1.0": ("cc0(?: 1 0)?(?: universal)?", "creative commons zero(?: v?1 0)?", "cc zero"),
}

#: Names that leave the version open.
NAMES = {
    "afl": ("academic free license",),
    "agpl": ("gnu affero general public license", "affero general public license", "gnu agpl", "agpl"),
    "apache": ("apache license", "apache software license", "apache licensed"),
    "artistic": ("artistic license",),
    "beerware": ("beerware license", "beer ware license"),
    "bsd": ("bsd license", "bsd licensed", "bsd style license", "berkeley software distribution license"),
    "cddl": ("common development and distribution license", "cddl"),
    "cecill": ("cecill(?: [abc])?(?: license)?",),
    "ecl": ("educational community license",),
    "epl": ("eclipse public license",),
    "eupl": ("european union public licen[cs]e", "eupl"),
    "gfdl": ("gnu free documentation license", "gfdl"),
    "gpl": ("general public license", "gnu general public license", "gnu gpl", "gpl license", "gpl licensed", "gpl compatible"),
    "isc": ("isc license", "isc licensed"),
    "lgpl": ("gnu lesser general public license", "gnu library general public license", "lesser general public license",
             "lgpl"),
    "libpng": ("libpng license", "png reference library license"),
    "mit": ("mit license", "mit licensed", "mit x11 license", "expat license", "x11 license"),
    "mpl": ("mozilla public license",),
    "ncsa": ("university of illinois ncsa open source license", "ncsa open source license"),
    "odbl": ("open database license", "odbl"),
    "ofl": ("open font license",),
    "ogl-uk": ("open government licen[cs]e",),
    "osl": ("open software license",),
    "postgresql": ("postgresql licen[cs]e",),
    "proprietary": ("rights reserved", "proprietary license", "commercial license", "user license agreement"),
    "psf-2.0": ("python software foundation license", "psf license"),
    "public-domain": ("public domain dedication", "released into the public domain", "dedicated to the public domain",
                      "placed in the public domain"),
    "qpl": ("q public license", "qt public license"),
    "ruby": ("ruby license",),
    "unlicense": ("unlicense",),
    "upl": ("universal permissive license",),
    "w3c": ("w3c software (?:notice and )?license",),
    "wtfpl": ("wtfpl", "fuck you want to public license"),
    "zlib": ("zlib license", "zlib libpng license"),
    "zpl": ("zope public license",),
}

#: Creative Commons licenses: the short form of each, and how its full name reads after "Attribution".
CREATIVE_COMMONS = {
    "by": "", "by-sa": " share ?alike", "by-nd": " no ?deriv(?:ative|ative work|ativework)?s", "by-nc": " non ?commercial",
    "by-nc-sa": " non ?commercial share ?alike", "by-nc-nd": " non ?commercial no ?deriv(?:ative|ative work|ativework)?s",
}
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


def _words(label: str) -> str:
    return label.replace("-", " ").replace(".", " ")


def creative_commons() -> list[Rule]:
    """Rules for each Creative Commons license, by short and full name, with and without a version."""
    rules = []
    for kind, full in CREATIVE_COMMONS.items():
        forms = (f"cc {_words(kind)}", f"creative commons attribution{full}", f"creativecommons org licenses {_words(kind)}")
        for form in forms:
            rules.append(Rule(f"cc-{kind}", NAME, form))
            rules += [Rule(f"cc-{kind}-{version}", VERSION, f"{form}(?: international| unported| license)* {_words(version)}")
                      for version in _CC_VERSIONS]
    return rules


def default_rules() -> list[Rule]:
    """All rules, strongest tier first."""
    tiers = ((PASSAGE, PASSAGES), (VERSION, VERSIONS), (NAME, NAMES))
    rules = [Rule(label, tier, pattern) for tier, table in tiers for label, patterns in table.items() for pattern in patterns]
    rules += creative_commons()
    labels = sorted({rule.label for rule in rules} - {"proprietary", "public-domain"})
    rules += [Rule(label, TAG, f"spdx license identifier {_words(label)}(?: only| or later)?") for label in labels]
    return sorted(rules, key=lambda rule: rule.tier)
