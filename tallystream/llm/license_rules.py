"""Signatures of licences over lower-case words joined by single spaces.

Each line is a label, a keyword that the text must hold before the signature is tried, and the
signature, a regular expression.  A table's signatures are more reliable than those of the tables
after it; where detections overlap, that order decides.
"""

from __future__ import annotations

import re
from typing import NamedTuple


class Rule(NamedTuple):
    label: str
    keyword: str
    signature: str
    level: int  # 0: sentences of a licence, 1: a name and version, 2: a name, 3: a hint


# Every signature holds one of these, so that a text without any isn't split into words.
GATES = ("licen", "spdx", "permission", "permitted", "domain", "redistribut", "copyleft", "rights reserved")

SENTENCES = r"""
mit | hereby | permission is hereby granted free of charge to any person obtaining a copy of this software
mit-0 | hereby | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so the software is provided
isc | fee | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that
0bsd | fee | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted the software is provided
hpnd | fee | permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted
ntp | fee | permission to use copy modify and distribute this software and its documentation for any purpose with or without fee is hereby granted
bsd | binary | redistribution and use in source and binary forms with or without modification are permitted
bsd-1-clause | binary | redistribution and use in source and binary forms with or without modification are permitted provided that the following condition is met
bsd-3-clause | endorse | endorse or promote products derived from this software without specific prior written permission
bsd-4-clause | advertising | all advertising materials mentioning features or use of this software must display the following acknowledge?ment.{0,80} redistributions?
zlib | alter | permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely
apache-2.0 | compliance | you may not use this (?:file|work) except in compliance with the license you may obtain a copy of the license at (?:http|https) www apache org licenses license 2 0
apache-2.0 | apache | licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license
gpl-2.0-or-later | either | redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2
gpl-3.0-or-later | either | redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3
gpl-2.0-only | version | redistribute it and or modify it under the terms of the gnu general public license version 2 as published by the free software foundation
gpl-3.0-only | version | redistribute it and or modify it under the terms of the gnu general public license version 3 as published by the free software foundation
lgpl-2.1-or-later | lesser | redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1
lgpl-3.0-or-later | lesser | redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 3
lgpl-2.0-or-later | library | redistribute it and or modify it under the terms of the gnu library general public license as published by the free software foundation
agpl-3.0-or-later | affero | redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation
gpl | copies | everyone is permitted to copy and distribute verbatim copies of this license document but changing it is not allowed
gfdl | document | permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
mpl-2.0 | mozilla | this source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.1 | mozilla | the contents of this file are subject to the mozilla public license version 1 1
cddl-1.0 | distribution | the contents of this file are subject to the terms of the common development and distribution license
epl-1.0 | accompanying | this program and the accompanying materials are made available under the terms of the eclipse public license v1 0
epl-2.0 | accompanying | this program and the accompanying materials are made available under the terms of the eclipse public license 2 0
eupl | eupl | licensed under the eupl
unlicense | unencumbered | this is free and unencumbered software released into the public domain
cc0-1.0 | waived | waived all copyright and related or neighboring rights to this work.{0,60} public domain
wtfpl | fuck | do what the fuck you want to public license
bsl-1.0 | obtaining | permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation
curl | fee | permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies the software is provided as is without warranty of any kind express or implied including
ofl-1.1 | font | this font software is licensed under the sil open font license version 1 1
artistic-2.0 | artistic | the artistic license 2 0 copyright
psf-2.0 | python | this license agreement is between the python software foundation
postgresql | fee | permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
unicode | unicode | permission is hereby granted free of charge to any person obtaining a copy of the unicode data files
libpng | source | permission is hereby granted to use copy modify and distribute this source code or portions hereof for any purpose without fee
openssl | openssl | redistributions of any form whatsoever must retain the following acknowledge?ment this product includes software developed by the openssl project
json | evil | sublicense.{0,200} the software shall be used for good not evil
cc-by | adapt | you are free to share copy and redistribute the material in any medium or format.{0,80} adapt
elastic-2.0 | hosted | you may not provide the software to third parties as a hosted or managed service.{0,400} license
proprietary | confidential | unauthorized copying of this file via any medium is strictly prohibited proprietary and confidential.{0,80} rights reserved
"""

VERSIONED_NAMES = r"""
apache-1.0 | apache | apache (?:software )?license(?: version| v)? 1 0
apache-1.1 | apache | apache (?:software )?license(?: version| v)? 1 1
apache-2.0 | apache | apache (?:software )?license(?: version| v)? ?2(?: 0)?
apache-2.0 | apache | license(?:d under)?(?: the)? apache 2(?: 0)?
apache-2.0 | apache | apache org licenses license 2 0
gpl-1.0 | general | general public license(?: version| v)? ?1(?: 0)?
gpl-2.0 | general | general public license(?: version| v)? ?2(?: 0)?
gpl-3.0 | general | general public license(?: version| v)? ?3(?: 0)?
gpl-2.0 | gpl | (?:license|licensed under(?: the)?)(?: gnu)? gpl ?v?2(?: 0)?
gpl-2.0 | gplv2 | (?:license|licensed under(?: the)?)(?: gnu)? gplv2
gpl-3.0 | gpl | (?:license|licensed under(?: the)?)(?: gnu)? gpl ?v?3(?: 0)?
gpl-3.0 | gplv3 | (?:license|licensed under(?: the)?)(?: gnu)? gplv3
gpl-2.0 | gpl | gnu org licenses (?:old licenses )?gpl 2 0
gpl-3.0 | gpl | gnu org licenses gpl 3 0
lgpl-2.0 | library | gnu library general public license(?: version| v)? ?2(?: 0)?
lgpl-2.1 | lesser | lesser general public license(?: version| v)? ?2 1
lgpl-3.0 | lesser | lesser general public license(?: version| v)? ?3(?: 0)?
lgpl-2.1 | lgpl | (?:license|licensed under(?: the)?)(?: gnu)? lgpl ?v?2 1
lgpl-3.0 | lgpl | (?:license|licensed under(?: the)?)(?: gnu)? lgpl ?v?3(?: 0)?
lgpl-2.1 | lgpl | gnu org licenses (?:old licenses )?lgpl 2 1
lgpl-3.0 | lgpl | gnu org licenses lgpl 3 0
agpl-3.0 | affero | affero general public license(?: version| v)? ?3(?: 0)?
agpl-1.0 | affero | affero general public license(?: version| v)? ?1(?: 0)?
agpl-3.0 | agpl | (?:license|licensed under(?: the)?)(?: gnu)? agpl ?v?3(?: 0)?
agpl-3.0 | agpl | gnu org licenses agpl 3 0
gfdl-1.1 | documentation | free documentation license(?: version| v)? ?1 1
gfdl-1.2 | documentation | free documentation license(?: version| v)? ?1 2
gfdl-1.3 | documentation | free documentation license(?: version| v)? ?1 3
mpl-1.0 | mozilla | mozilla public license(?: version| v)? ?1 0
mpl-1.1 | mozilla | mozilla public license(?: version| v)? ?1 1
mpl-2.0 | mozilla | mozilla public license(?: version| v)? ?2(?: 0)?
mpl-2.0 | mpl | (?:license|licensed under(?: the)?) mpl ?v?2(?: 0)?
epl-1.0 | eclipse | eclipse public license(?: version| v)? ?1(?: 0)?
epl-2.0 | eclipse | eclipse public license(?: version| v)? ?2(?: 0)?
edl-1.0 | eclipse | eclipse distribution license(?: version| v)? ?1(?: 0)?
cddl-1.0 | distribution | common development and distribution license(?: cddl)?(?: version| v)? ?1 0
cddl-1.1 | distribution | common development and distribution license(?: cddl)?(?: version| v)? ?1 1
cpl-1.0 | common | common public license(?: version| v)? ?1 0
ipl-1.0 | ibm | ibm public license(?: version| v)? ?1 0
eupl-1.1 | european | european union public licen[cs]e(?: version| v)? ?1 1
eupl-1.2 | european | european union public licen[cs]e(?: version| v)? ?1 2
osl-3.0 | open | open software license(?: version| v)? ?3(?: 0)?
afl-3.0 | academic | academic free license(?: version| v)? ?3(?: 0)?
artistic-1.0 | artistic | artistic license(?: version| v)? ?1 0
artistic-2.0 | artistic | artistic license(?: version| v)? ?2(?: 0)?
bsl-1.0 | boost | boost software license(?: version| v)? ?1 0
ofl-1.0 | font | open font license(?: version| v)? ?1 0
ofl-1.1 | font | open font license(?: version| v)? ?1 1
zpl-2.1 | zope | zope public license(?: version| v)? ?2 1
php-3.01 | php | php license(?: version| v)? ?3 01
psf-2.0 | python | python software foundation license(?: version| v)? ?2
lppl-1.3 | latex | latex project public license(?: version| v)? ?1 3
qpl-1.0 | q | q public license(?: version| v)? ?1 0
npl-1.1 | netscape | netscape public license(?: version| v)? ?1 1
apsl-2.0 | apple | apple public source license(?: version| v)? ?2(?: 0)?
w3c | w3c | w3c software (?:notice and )?(?:document )?license
ms-pl | microsoft | microsoft public license
ms-rl | microsoft | microsoft reciprocal license
ncsa | illinois | university of illinois(?: ncsa)? open source license
upl-1.0 | universal | universal permissive license(?: version| v)? ?1 0
ecl-2.0 | educational | educational community license(?: version| v)? ?2 0
mulan-2.0 | mulan | mulan permissive software license(?: version| v)? ?2
bsd-2-clause | 2 | (?:bsd 2 clause|2 clause bsd)(?: simplified)? license
bsd-2-clause | two | two clause bsd license
bsd-2-clause | simplified | simplified bsd license
bsd-2-clause | freebsd | freebsd license
bsd-3-clause | 3 | (?:bsd 3 clause|3 clause bsd)(?: new| revised| new or revised)? license
bsd-3-clause | three | three clause bsd license
bsd-3-clause | bsd | (?:new|revised|modified) bsd license
bsd-4-clause | bsd | (?:original|old|4 clause) bsd license
0bsd | bsd | (?:zero clause|0 clause) bsd license
cc0-1.0 | cc0 | licen[cs]ed under(?: the)?(?: creative commons)? cc0(?: 1 0)?
cc0-1.0 | zero | (?:creative commons|cc) zero(?: v?1 0)?(?: universal)? (?:license|public domain)
cc0-1.0 | universal | cc0 1 0 universal public domain
cc0-1.0 | creativecommons | creativecommons org publicdomain zero 1 0
cc-by-nc-nd | cc | licen[cs]ed under(?: a| the)? cc by nc nd(?: \d \d)?
cc-by-nc-sa | cc | licen[cs]ed under(?: a| the)? cc by nc sa(?: \d \d)?
cc-by-nc | cc | licen[cs]ed under(?: a| the)? cc by nc(?: \d \d)?
cc-by-nd | cc | licen[cs]ed under(?: a| the)? cc by nd(?: \d \d)?
cc-by-sa | cc | licen[cs]ed under(?: a| the)? cc by sa(?: \d \d)?
cc-by | cc | licen[cs]ed under(?: a| the)? cc by(?: \d \d)?
cc-by-nc-nd | creativecommons | creativecommons org licenses by nc nd
cc-by-nc-sa | creativecommons | creativecommons org licenses by nc sa
cc-by-nc | creativecommons | creativecommons org licenses by nc
cc-by-nd | creativecommons | creativecommons org licenses by nd
cc-by-sa | creativecommons | creativecommons org licenses by sa
cc-by | creativecommons | creativecommons org licenses by
cc-by-nc-nd | commercial | creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?(?: \d \d)?(?: international| unported| generic)? licen[cs]e
cc-by-nc-sa | commercial | creative commons attribution non ?commercial share ?alike(?: \d \d)?(?: international| unported| generic)? licen[cs]e
cc-by-nc | commercial | creative commons attribution non ?commercial(?: \d \d)?(?: international| unported| generic)? licen[cs]e
cc-by-nd | attribution | creative commons attribution no ?deriv(?:ative)?s?(?: works)?(?: \d \d)?(?: international| unported| generic)? licen[cs]e
cc-by-sa | attribution | creative commons attribution share ?alike(?: \d \d)?(?: international| unported| generic)? licen[cs]e
cc-by | attribution | creative commons attribution(?: \d \d)?(?: international| unported| generic)? licen[cs]e
odbl-1.0 | database | open (?:data commons open )?database license(?: odbl)?(?: version| v)?(?: ?1 0)?
odc-by-1.0 | commons | open data commons attribution license
pddl-1.0 | commons | open data commons public domain dedication and license
cdla-permissive | data | community data license agreement permissive
cdla-sharing | data | community data license agreement sharing
ogl-3.0 | government | open government licen[cs]e v?(?:ersion )?3(?: 0)?
ogl-2.0 | government | open government licen[cs]e v?(?:ersion )?2(?: 0)?
etalab-2.0 | ouverte | licence ouverte(?: open licence)?(?: version)? 2 0
busl-1.1 | business | business source license(?: version| v)?(?: ?1 1)?
sspl-1.0 | server | server side public license
elastic-2.0 | elastic | elastic license(?: version| v)?(?: ?2 0)?
polyform | polyform | polyform (?:noncommercial|small business|shield|strict|perimeter|internal use|free trial) license
openrail | rail | (?:creativeml |bigscience |bigcode )?open rail(?: m)? license
openrail | openrail | (?:creativeml |bigscience |bigcode )?openrail(?: m)?(?: \w+)? license
blueoak-1.0.0 | blue | blue oak model license
"""

NAMES = r"""
mit | opensource | opensource org licenses? mit
mit | expat | expat license
mit | licensed | licen[cs]ed under(?: the)?(?: terms of the)? mit
mit | x11 | (?:x11|mit x11) license
isc | isc | isc license
bsd | bsd | bsd(?: style| like)? licen[cs]e
bsd | bsd | licen[cs]ed under(?: the)?(?: terms of the)? bsd
apache | licensed | licen[cs]ed under(?: the)?(?: terms of the)? apache
gpl | gpl | licen[cs]ed under(?: the)?(?: terms of the)?(?: gnu)? gpl
gpl | gpl | gpl licen[cs]e
gpl | gnu | gnu (?:general )?public licen[cs]e
lgpl | lesser | lesser general public license
lgpl | library | gnu library general public license
lgpl | lgpl | lgpl licen[cs]e
lgpl | lgpl | licen[cs]ed under(?: the)?(?: terms of the)?(?: gnu)? lgpl
agpl | affero | affero general public license
agpl | agpl | agpl licen[cs]e
agpl | agpl | licen[cs]ed under(?: the)?(?: terms of the)?(?: gnu)? agpl
gfdl | documentation | gnu free documentation license
mpl | mozilla | mozilla public license
mpl | mpl | licen[cs]ed under(?: the)?(?: terms of the)? mpl
epl | eclipse | eclipse public license
cddl | distribution | common development and distribution license
cpl | common | common public license
eupl | european | european union public licen[cs]e
osl | software | open software license
afl | academic | academic free license
artistic | artistic | artistic license
perl | perl | same terms as perl itself.{0,80} licen[cs]e
perl | perl | licen[cs]ed under the same terms as perl
ruby | ruby | ruby license
bsl | boost | boost software license
ofl | font | (?:sil )?open font license
zlib | zlib | zlib(?: libpng)? license
zpl | zope | zope public license
php | php | php license
psf | python | python software foundation license
lppl | latex | latex project public license
unlicense | unlicense | (?:the unlicense|unlicense org)
wtfpl | wtfpl | wtfpl licen[cs]e
npl | netscape | netscape public license
apsl | apple | apple public source license
vim | vim | vim license
openssl | openssl | openssl license
imagemagick | imagemagick | imagemagick license
freetype | freetype | freetype (?:project )?license
ijg | jpeg | independent jpeg group.{0,40} license
tcl | tcl | tcl tk license
ecl | educational | educational community license
ncsa | ncsa | ncsa open source license
cecill | cecill | (?:cecill(?: b| c)? licen[cs]e|licence cecill)
json | json | json license
beerware | beerware | beerware license
creative-commons | creative | licen[cs]ed under(?: a| the)? creative commons
creative-commons | creative | creative commons licen[cs]e
ogl | government | open government licen[cs]e
etalab | ouverte | licence ouverte
public-domain | public | (?:released|placed|dedicated|is) (?:in|into|to) the public domain
llama | llama | llama \d(?: \d)? community license
gemma | gemma | gemma terms of use.{0,60} license
"""

HINTS = r"""
public-domain | public | public domain
proprietary | reserved | all rights reserved
proprietary | commercial | commercial license
proprietary | evaluation | evaluation license
proprietary | proprietary | proprietary license
proprietary | agreement | end user license agreement
copyleft | copyleft | copyleft
permissive | permissive | permissive license
open-source | open | open source license
free-software | free | free software license
noncommercial | commercial | license.{0,40} non ?commercial use
unknown-license | license | license (?:file|text|terms|agreement)
unknown-license | license | (?:see|under) the license
unknown-license | license | under (?:this|a|the following) license
unknown-license | licence | under (?:this|a|the) licence
"""

# Identifiers that an SPDX tag may name, as its words.
TAGGED = """
0bsd, afl 3 0, agpl 3 0 only, agpl 3 0 or later, apache 1 1, apache 2 0, artistic 2 0, bsd 2 clause, bsd 3 clause,
bsd 4 clause, bsl 1 0, busl 1 1, cc by 4 0, cc by nc 4 0, cc by sa 4 0, cc0 1 0, cddl 1 0, cecill 2 1, ecl 2 0,
epl 1 0, epl 2 0, eupl 1 1, eupl 1 2, gpl 2 0 only, gpl 2 0 or later, gpl 3 0 only, gpl 3 0 or later, isc,
lgpl 2 1 only, lgpl 2 1 or later, lgpl 3 0 only, lgpl 3 0 or later, lppl 1 3c, mit, mit 0, mpl 1 1, mpl 2 0, ms pl,
ms rl, mulanpsl 2 0, ncsa, odbl 1 0, ofl 1 1, osl 3 0, postgresql, unlicense, upl 1 0, wtfpl, zlib
"""


def _rules() -> tuple[Rule, ...]:
    tags = [name.strip() for name in TAGGED.split(",")]
    label = lambda name: re.sub(r"(\d) (?=\d)", r"\1.", name).replace(" ", "-")
    rules = [Rule(label(name), "spdx", f"spdx license identifier {name}", 0) for name in tags]
    for level, table in enumerate((SENTENCES, VERSIONED_NAMES, NAMES, HINTS)):
        for line in table.strip().splitlines():
            rules.append(Rule(*line.split(" | "), level))
    return tuple(rules)


RULES = _rules()
