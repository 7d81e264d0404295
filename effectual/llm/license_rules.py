"""Signatures of licences: patterns over the words of a text, one space between words.

Punctuation separates words, so "GPL-3.0" reads ``gpl 3 0``, and a web address is a run of words too.  Case does not matter.
"""

from __future__ import annotations

#: Optional wording that licence names and notices share.
_PARTS = {"{v}": "(?:v|v |version |ver )?", "{.0}": "(?: 0)?", "{later}": "(?: or later| or any later version| or at your option any later version)",
          "{only}": "(?: only)?", "{intl}": "(?: international| unported| generic)?", "{licence}": "licen[cs]e"}

#: Labels with their identifier in package metadata and file headers.
IDENTIFIERS = {
    "mit": "MIT", "mit-0": "MIT-0", "apache-1.1": "Apache-1.1", "apache-2": "Apache-2.0", "bsd-1": "BSD-1-Clause", "bsd-2": "BSD-2-Clause", "bsd-3": "BSD-3-Clause",
    "bsd-4": "BSD-4-Clause", "0bsd": "0BSD", "isc": "ISC", "zlib": "Zlib", "libpng": "libpng-2.0", "bsl-1": "BSL-1.0", "unlicense": "Unlicense", "wtfpl": "WTFPL",
    "gpl-1": "GPL-1.0", "gpl-2": "GPL-2.0", "gpl-3": "GPL-3.0", "lgpl-2": "LGPL-2.0", "lgpl-2.1": "LGPL-2.1", "lgpl-3": "LGPL-3.0", "agpl-1": "AGPL-1.0", "agpl-3": "AGPL-3.0",
    "gfdl-1.1": "GFDL-1.1", "gfdl-1.2": "GFDL-1.2", "gfdl-1.3": "GFDL-1.3", "mpl-1": "MPL-1.0", "mpl-1.1": "MPL-1.1", "mpl-2": "MPL-2.0", "epl-1": "EPL-1.0", "epl-2": "EPL-2.0",
    "cddl-1": "CDDL-1.0", "cddl-1.1": "CDDL-1.1", "cpl-1": "CPL-1.0", "eupl-1.1": "EUPL-1.1", "eupl-1.2": "EUPL-1.2", "osl-3": "OSL-3.0", "afl-3": "AFL-3.0", "artistic-1": "Artistic-1.0",
    "artistic-2": "Artistic-2.0", "ms-pl": "MS-PL", "ms-rl": "MS-RL", "ofl-1.1": "OFL-1.1", "odbl-1": "ODbL-1.0", "odc-by-1": "ODC-By-1.0", "pddl-1": "PDDL-1.0", "python-2": "Python-2.0",
    "psf-2": "PSF-2.0", "php-3": "PHP-3.01", "ruby": "Ruby", "postgresql": "PostgreSQL", "openssl": "OpenSSL", "curl": "curl", "ncsa": "NCSA", "x11": "X11", "w3c": "W3C", "ecl-2": "ECL-2.0",
    "cecill-2.1": "CECILL-2.1", "cecill-b": "CECILL-B", "cecill-c": "CECILL-C", "blueoak-1": "BlueOak-1.0.0", "sspl-1": "SSPL-1.0", "busl-1.1": "BUSL-1.1", "elastic-2": "Elastic-2.0",
    "upl-1": "UPL-1.0", "vim": "Vim", "tcl": "TCL", "unicode": "Unicode-DFS-2016", "hpnd": "HPND", "icu": "ICU", "ipl-1": "IPL-1.0", "qpl-1": "QPL-1.0", "rpl-1.5": "RPL-1.5", "sleepycat": "Sleepycat",
    "zpl-2.1": "ZPL-2.1", "watcom-1": "Watcom-1.0", "nasa-1.3": "NASA-1.3", "mulan-2": "MulanPSL-2.0", "cc0": "CC0-1.0",
    **{f"cc-{kind}": f"CC-{kind.upper()}" for kind in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")},
}

#: What licences say of themselves and what their notices say.
NOTICES = """
mit | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit | permission is hereby granted free of charge
bsd-3 | neither the name of (?:[^ ]+ ){1,12}may be used to endorse or promote products derived from this software
bsd-4 | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
bsd | redistribution and use in source and binary forms with or without modification are permitted
isc | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted
zlib | this software is provided as is without any express or implied warranty in no event will the authors be held liable
unlicense | this is free and unencumbered software released into the public domain
wtfpl | do what the [^ ]+ you want to public {licence}
apache-2 | you may not use this file except in compliance with the {licence}
apache-2 | licensed to the apache software foundation asf under one or more contributor {licence} agreements
gpl-3 | it under the terms of the gnu general public {licence} as published by the free software foundation either version 3
gpl-2 | it under the terms of the gnu general public {licence} as published by the free software foundation either version 2
lgpl-2.1 | it under the terms of the gnu lesser general public {licence} as published by the free software foundation either version 2 1
lgpl-3 | it under the terms of the gnu lesser general public {licence} as published by the free software foundation either version 3
agpl-3 | it under the terms of the gnu affero general public {licence} as published by the free software foundation either version 3
gfdl | permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation {licence}
gpl | this program is free software you can redistribute it and or modify it
gpl | you should have received a copy of the gnu general public {licence}
lgpl | you should have received a copy of the gnu lesser general public {licence}
agpl | you should have received a copy of the gnu affero general public {licence}
mpl-2 | this source code form is subject to the terms of the mozilla public {licence} {v}2 0
mpl-1.1 | the contents of this file are subject to the mozilla public {licence} version 1 1
epl | this program and the accompanying materials are made available under the terms of the eclipse public {licence}
bsl-1 | permission is hereby granted free of charge to any person or organization obtaining a copy of the software
ofl-1.1 | this font software is licensed under the sil open font {licence}
cc0 | to the extent possible under law (?:[^ ]+ ){1,12}has waived all copyright and related or neighboring rights
public-domain | (?:released|dedicated|placed) (?:in)?to the public domain
public-domain | (?:is|are) in the public domain
proprietary | all rights reserved(?: worldwide)?
proprietary | may not be (?:copied|reproduced) (?:[^ ]+ ){0,8}without (?:[^ ]+ ){0,4}permission
proprietary | confidential and proprietary
proprietary | for personal use only
"""

#: Names of licences, the longer before the shorter.
NAMES = """
mit | (?:mit|expat) {licence}
mit-0 | mit no attribution(?: {licence})?
apache-2 | apache(?: software)?(?: public)? {licence} {v}2{.0}
apache-2 | apache {v}2{.0}(?: {licence})?
apache-1.1 | apache(?: software)? {licence} {v}1 1
apache | apache(?: software)? {licence}
bsd-2 | bsd 2 clause(?: {licence})?
bsd-2 | (?:2 clause|two clause|simplified) bsd(?: {licence})?
bsd-3 | bsd 3 clause(?: {licence})?
bsd-3 | (?:3 clause|three clause|new|revised|modified) bsd(?: {licence})?
bsd-4 | (?:4 clause|four clause|original) bsd(?: {licence})?
0bsd | (?:0|zero clause )bsd(?: {licence})?
bsd | bsd(?: style)? {licence}
isc | isc {licence}
zlib | zlib(?: libpng)? {licence}
libpng | (?:png reference library|libpng) {licence}
bsl-1 | boost(?: software)? {licence}(?: {v}1{.0})?
unlicense | the unlicense
wtfpl | wtfpl
gpl-3 | gnu general public {licence} {v}3{.0}{later}?{only}
gpl-2 | gnu general public {licence} {v}2{.0}{later}?{only}
gpl-1 | gnu general public {licence} {v}1{.0}{later}?{only}
gpl-3 | (?:gnu )?gpl ?{v}3{.0}{later}?{only}
gpl-2 | (?:gnu )?gpl ?{v}2{.0}{later}?{only}
gpl | gnu general public {licence}
gpl | gnu gpl(?: {licence})?
gpl | gpl licen[cs]ed?
lgpl-3 | gnu (?:lesser|library) general public {licence} {v}3{.0}{later}?{only}
lgpl-2.1 | gnu (?:lesser|library) general public {licence} {v}2 1{later}?{only}
lgpl-2 | gnu (?:lesser|library) general public {licence} {v}2{.0}{later}?{only}
lgpl-3 | (?:gnu )?lgpl ?{v}3{.0}{later}?{only}
lgpl-2.1 | (?:gnu )?lgpl ?{v}2 1{later}?{only}
lgpl | gnu (?:lesser|library) general public {licence}
lgpl | lgpl licen[cs]ed?
agpl-3 | gnu affero general public {licence} {v}3{.0}{later}?{only}
agpl-3 | (?:gnu )?agpl ?{v}3{.0}{later}?{only}
agpl | gnu affero general public {licence}
agpl | agpl licen[cs]ed?
gfdl-1.3 | gnu free documentation {licence} {v}1 3{later}?
gfdl-1.2 | gnu free documentation {licence} {v}1 2{later}?
gfdl | gnu free documentation {licence}
gfdl | gnu fdl
mpl-2 | mozilla public {licence} {v}2{.0}
mpl-1.1 | mozilla public {licence} {v}1 1
mpl | mozilla public {licence}
epl-2 | eclipse public {licence} {v}2{.0}
epl-1 | eclipse public {licence} {v}1{.0}
epl | eclipse public {licence}
cddl-1.1 | common development and distribution {licence} {v}1 1
cddl | common development and distribution {licence}
cpl-1 | common public {licence}(?: {v}1{.0})?
eupl-1.2 | european union public {licence} {v}1 2
eupl | european union public {licence}
osl-3 | open software {licence}(?: {v}3{.0})?
afl-3 | academic free {licence}(?: {v}3{.0})?
artistic-2 | artistic {licence} {v}2{.0}
artistic | (?:perl )?artistic {licence}
ms-pl | microsoft public {licence}
ms-rl | microsoft reciprocal {licence}
ofl-1.1 | (?:sil )?open font {licence}(?: {v}1 1)?
odbl-1 | (?:open data commons )?open database {licence}(?: {v}1{.0})?
odc-by-1 | open data commons attribution {licence}
pddl-1 | (?:open data commons )?public domain dedication and {licence}
python-2 | python(?: software foundation)? {licence}(?: {v}2{.0})?
php-3 | php {licence}(?: {v}3(?: 01| 0)?)?
ruby | ruby {licence}
postgresql | postgresql {licence}
openssl | openssl {licence}
ncsa | university of illinois(?: ncsa)? open source {licence}
x11 | (?:x11|x consortium) {licence}
w3c | w3c software(?: notice and)? {licence}
ecl-2 | educational community {licence}(?: {v}2{.0})?
cecill | cecill(?: [bc])?(?: {v}2(?: 1)?)? {licence}
blueoak-1 | blue oak model {licence}
sspl-1 | server side public {licence}
busl-1.1 | business source {licence}(?: {v}1 1)?
elastic-2 | elastic {licence}(?: {v}2{.0})?
upl-1 | universal permissive {licence}
mulan-2 | mulan permissive software {licence}
open-government | open government {licence}(?: {v}[123]{.0})?
open-rail | (?:creativeml |bigscience |bigcode )?openrail(?: [ms])?(?: {licence})?
llama | llama [23](?: [0-9])? community {licence}(?: agreement)?
cc0 | cc0(?: {v}1{.0})?(?: universal)?
cc0 | creative commons zero(?: {v}1{.0})?(?: universal)?
cc-by-nc-nd | cc by nc nd(?: {licence})?(?: {v}[1-4] [05])?{intl}
cc-by-nc-nd | creative commons (?:attribution noncommercial noderiv(?:ative)?s|attribution non commercial no deriv(?:ative)?s)(?: {licence})?(?: {v}[1-4] [05])?{intl}
cc-by-nc-sa | cc by nc sa(?: {licence})?(?: {v}[1-4] [05])?{intl}
cc-by-nc-sa | creative commons (?:attribution noncommercial sharealike|attribution non commercial share alike)(?: {licence})?(?: {v}[1-4] [05])?{intl}
cc-by-nc | cc by nc(?: {licence})?(?: {v}[1-4] [05])?{intl}
cc-by-nc | creative commons (?:attribution noncommercial|attribution non commercial)(?: {licence})?(?: {v}[1-4] [05])?{intl}
cc-by-nd | cc by nd(?: {licence})?(?: {v}[1-4] [05])?{intl}
cc-by-nd | creative commons (?:attribution noderiv(?:ative)?s|attribution no deriv(?:ative)?s)(?: {licence})?(?: {v}[1-4] [05])?{intl}
cc-by-sa | cc by sa(?: {licence})?(?: {v}[1-4] [05])?{intl}
cc-by-sa | creative commons (?:attribution sharealike|attribution share alike)(?: {licence})?(?: {v}[1-4] [05])?{intl}
cc-by | cc by(?: {licence})?(?: {v}[1-4] [05])?{intl}
cc-by | creative commons attribution(?: {licence})?(?: {v}[1-4] [05])?{intl}
cc | creative commons {licence}
"""

#: Web addresses of licence texts.
ADDRESSES = """
apache-2 | apache org licenses license 2 0
gpl-3 | gnu org licenses gpl 3 0
gpl-2 | gnu org licenses (?:old licenses )?gpl 2 0
lgpl-3 | gnu org licenses lgpl 3 0
lgpl-2.1 | gnu org licenses (?:old licenses )?lgpl 2 1
agpl-3 | gnu org licenses agpl 3 0
gfdl | gnu org licenses fdl(?: 1 [123])?
gpl | gnu org (?:licenses|copyleft) gpl
mpl-2 | mozilla org (?:en us )?mpl 2 0
epl-2 | eclipse org legal epl 2 0
epl-1 | eclipse org legal epl v10
bsl-1 | boost org license 1 0
unlicense | unlicense org
ofl-1.1 | scripts sil org ofl
odbl-1 | opendatacommons org licenses odbl
cc0 | creativecommons org publicdomain zero 1 0
public-domain | creativecommons org publicdomain mark 1 0
cc-by-nc-nd | creativecommons org licenses by nc nd [1-4] [05]
cc-by-nc-sa | creativecommons org licenses by nc sa [1-4] [05]
cc-by-nc | creativecommons org licenses by nc [1-4] [05]
cc-by-nd | creativecommons org licenses by nd [1-4] [05]
cc-by-sa | creativecommons org licenses by sa [1-4] [05]
cc-by | creativecommons org licenses by [1-4] [05]
"""

#: Mentions of a licence that nothing above names.
MENTIONS = """
other | (?:licensed|released|distributed|available|published) under (?:the |a |an )(?:[^ ]+ ){1,4}licen[cs]e
other | see the (?:[^ ]+ )?licen[cs]e file
other | subject to the terms of the (?:[^ ]+ ){0,4}licen[cs]e
"""


def lines(table: str) -> list[tuple[str, str]]:
    """Labels and patterns of a table, with the shared wording filled in."""
    for name, part in _PARTS.items():
        table = table.replace(name, part)
    return [tuple(x.split(" | ", 1)) for x in table.strip().splitlines()]


def identifier_patterns() -> list[tuple[str, str]]:
    """File headers and package metadata that give a licence by its identifier, the longer ones first."""
    words = {label: i.lower().replace("-", " ").replace(".", " ") for label, i in IDENTIFIERS.items()}
    found = []
    for label in sorted(words, key=lambda x: -len(words[x])):
        found.append((label, f"spdx license identifier {words[label]}(?: or later| only)?"))
        found.append((label, f"opensource org licenses? {words[label]}"))
    return found
