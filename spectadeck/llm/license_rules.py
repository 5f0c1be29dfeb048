"""Rules for detecting license notices and license texts.

Patterns match whole words in normalised text: lowercased, with ASCII punctuation removed and a
single space between words. For example, "Apache-2.0" becomes `apache 2 0`.

Each line of a rule table is `label | keywords | pattern`. Every match contains one of the keywords,
and the pattern is only evaluated around them. In both fields, `license` also matches `licence`.
In a pattern, `~` matches up to six arbitrary words.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseRule:
    """A license detection rule. Matches with a higher `confidence` take priority."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    confidence: float


def parse_rules(table: str, confidence: float) -> tuple[LicenseRule, ...]:
    rules = []
    for line in table.strip().splitlines():
        label, keywords, pattern = line.split(" | ", maxsplit=2)
        spellings = keywords.split() + keywords.replace("license", "licence").split()
        pattern = pattern.replace("license", "licen[sc]e").replace(
            " ~", "( [^ ]+){0,6}?"
        )
        rules.append(
            LicenseRule(label, tuple(dict.fromkeys(spellings)), pattern, confidence)
        )
    return tuple(rules)


# Notices that specify a version together with an option or an exception.
_QUALIFIED_RULES = """
gpl-2.0-or-later | later | (gnu )?general public license ~ ~ version 2 ~ ~ any later version
gpl-3.0-or-later | later | (gnu )?general public license ~ ~ version 3 ~ ~ any later version
gpl-2.0-or-later | later | (gnu )?gpl ?v?2( 0)? or (any )?later
gpl-3.0-or-later | later | (gnu )?gpl ?v?3( 0)? or (any )?later
lgpl-2.0-or-later | later | (gnu )?library general public license ~ ~ version 2 ~ ~ later version
lgpl-2.1-or-later | later | (gnu )?lesser general public license ~ ~ version 2 1 ~ ~ later version
lgpl-3.0-or-later | later | (gnu )?lesser general public license ~ ~ version 3 ~ ~ later version
lgpl-2.1-or-later | later | (gnu )?lgpl ?v?2 1 or (any )?later
lgpl-3.0-or-later | later | (gnu )?lgpl ?v?3( 0)? or (any )?later
agpl-3.0-or-later | affero | (gnu )?affero general public license ~ ~ version 3 ~ ~ later version
agpl-3.0-or-later | later | (gnu )?agpl ?v?3( 0)? or (any )?later
gfdl-1.2-or-later | later | (gnu )?free documentation license version 1 2 or any later version
gfdl-1.3-or-later | later | (gnu )?free documentation license version 1 3 or any later version
gpl-2.0-with-classpath | classpath | gpl ?v?2( 0)?( only)? with (the )?classpath exception
gpl-2.0-with-syscall-note | syscall | gpl 2 0( only)? with linux syscall note
gpl-3.0-with-gcc-exception | gcc | gcc runtime library exception( version 3 1)?
apache-2.0-with-llvm | llvm | apache (license )?v?2 0 with llvm exceptions?
mpl-2.0-no-copyleft | secondary | incompatible with secondary licenses ~ mozilla public license
"""

# License names with a version or a variant.
_VERSIONED_RULES = """
gpl-1.0 | general | (gnu )?general public license ~ (version |v ?)1( 0)?
gpl-2.0 | general | (gnu )?general public license ~ (version |v ?)2( 0)?
gpl-3.0 | general | (gnu )?general public license ~ (version |v ?)3( 0)?
gpl-2.0 | gnu | version 2 of the gnu general public license
gpl-3.0 | gnu | version 3 of the gnu general public license
gpl-2.0 | gpl gpl2 gplv2 | (gnu )?gpl( version | ?v?)2( 0)?( only)?
gpl-3.0 | gpl gpl3 gplv3 | (gnu )?gpl( version | ?v?)3( 0)?( only)?
lgpl-2.0 | general | (gnu )?library general public license ~ (version |v ?)2( 0)?
lgpl-2.1 | lesser | (gnu )?lesser general public license ~ (version |v ?)2 1
lgpl-3.0 | lesser | (gnu )?lesser general public license ~ (version |v ?)3( 0)?
lgpl-2.0 | lgpl | (gnu )?lgpl v?2 0( only)?
lgpl-2.1 | lgpl lgpl2 lgplv2 | (gnu )?lgpl( version | ?v?)2 1( only)?
lgpl-3.0 | lgpl lgpl3 lgplv3 | (gnu )?lgpl( version | ?v?)3( 0)?( only)?
agpl-1.0 | affero | affero general public license ~ (version |v ?)1( 0)?
agpl-3.0 | affero | (gnu )?affero general public license ~ (version |v ?)3( 0)?
agpl-3.0 | agpl agpl3 agplv3 | (gnu )?agpl( version | ?v?)3( 0)?( only)?
gfdl-1.1 | documentation gfdl | (gnu )?(free documentation license|gfdl) (version |v ?)?1 1
gfdl-1.2 | documentation gfdl | (gnu )?(free documentation license|gfdl) (version |v ?)?1 2
gfdl-1.3 | documentation gfdl | (gnu )?(free documentation license|gfdl) (version |v ?)?1 3
apache-1.0 | apache | apache (software )?license (version |v ?)?1 0
apache-1.1 | apache | apache (software )?license (version |v ?)?1 1
apache-2.0 | apache | apache (software )?license (version |v ?)?2( 0)?
apache-2.0 | apache | apache v?2( 0)? licensed?|(license|identifier|under( the)?) apache 2 0
apache-2.0 | apache | apache org licenses license 2 0
mit-0 | mit | mit no attribution( license)?|(license|identifier) mit 0
bsd-0-clause | bsd 0bsd | 0bsd|(bsd zero clause|zero clause bsd)( license)?
bsd-1-clause | bsd | (bsd 1 clause|1 clause bsd)( license)?
bsd-2-clause | bsd | (bsd (2|two) clause|(2|two) clause bsd|simplified bsd)( license)?
bsd-2-clause | freebsd | freebsd license
bsd-2-clause-patent | bsd | bsd 2 clause (plus )?patent( license)?
bsd-3-clause | bsd | (bsd (3|three) clause|(3|three) clause bsd)( license)?
bsd-3-clause | bsd | (new|modified|revised) bsd license
bsd-3-clause-clear | bsd | clear bsd license|bsd 3 clause clear
bsd-4-clause | bsd | (bsd (4|four) clause|(4|four) clause bsd)( license)?|original bsd license
mpl-1.0 | mozilla mpl | (mozilla public license|mpl) (version |v ?)?1 0
mpl-1.1 | mozilla mpl | (mozilla public license|mpl) (version |v ?)?1 1
mpl-2.0 | mozilla mpl | (mozilla public license|mpl) (version |v ?)?2 0
epl-1.0 | eclipse epl | (eclipse public license|epl) (version |v ?)?1 ?0
epl-2.0 | eclipse epl | (eclipse public license|epl) (version |v ?)?2 ?0
cddl-1.0 | distribution cddl | (common development and distribution license|cddl) ~ v?1 0
cddl-1.1 | distribution cddl | (common development and distribution license|cddl) ~ v?1 1
eupl-1.1 | european eupl | (european union public license|eupl) (version |v ?)?1 1
eupl-1.2 | european eupl | (european union public license|eupl) (version |v ?)?1 2
artistic-1.0 | artistic | artistic (license )?(version |v ?)?1 0
artistic-2.0 | artistic | artistic (license )?(version |v ?)?2 0
afl-2.1 | academic afl | (academic free license|afl) (version |v ?)?2 1
afl-3.0 | academic afl | (academic free license|afl) (version |v ?)?3 0
osl-2.1 | license osl | (open software license|osl) (version |v ?)?2 1
osl-3.0 | license osl | (open software license|osl) (version |v ?)?3 0
ecl-2.0 | educational ecl | (educational community license|ecl) (version |v ?)?2 0
cecill-2.1 | cecill | cecill (license )?(version |v ?)?2 1
cecill-b | cecill | cecill b( license)?
cecill-c | cecill | cecill c( license)?
lppl-1.3 | latex lppl | (latex project public license|lppl) ~ v?1 3[abc]?
ofl-1.1 | font ofl | (sil )?(open font license|ofl) (version |v ?)?1 1
php-3.01 | php | php license (version |v ?)?3 01|version 3 01 of the php license
zpl-2.1 | zope zpl | (zope public license|zpl) (version |v ?)?2 1
mulan-psl-2.0 | mulan mulanpsl | mulan( ?psl| permissive software license) (version |v ?)?2( 0)?
busl-1.1 | business busl | (business source license|busl) (version |v ?)?1 1
elastic-2.0 | elastic | elastic license (version |v ?)?2( 0)?
cdla-permissive | cdla permissive | (cdla|community data license agreement) permissive
cdla-sharing | cdla sharing | (cdla|community data license agreement) sharing
polyform-noncommercial | polyform | polyform noncommercial( license)?
polyform-shield | polyform | polyform shield( license)?
polyform-small-business | polyform | polyform small business( license)?
ogl-uk-3.0 | government ogl | (open government license|ogl( uk)?) (version |v ?)?3( 0)?
dl-de-by-2.0 | datenlizenz | datenlizenz deutschland ~ namensnennung
dl-de-zero-2.0 | datenlizenz | datenlizenz deutschland ~ zero
cc0-1.0 | cc0 | cc0( 1 0)?( universal)?
cc0-1.0 | zero | (creative commons|cc) zero|creativecommons org publicdomain zero
cc-pdm | mark | public domain mark|creativecommons org publicdomain mark
cc-by-2.0 | cc attribution | (cc by|creative commons attribution( license)?) 2 0
cc-by-2.5 | cc attribution | (cc by|creative commons attribution( license)?) 2 5
cc-by-3.0 | cc attribution | (cc by|creative commons attribution( license)?) 3 0
cc-by-4.0 | cc attribution | (cc by|creative commons attribution( license)?) 4 0
cc-by-3.0 | creativecommons | creativecommons org licenses by 3 0
cc-by-4.0 | creativecommons | creativecommons org licenses by 4 0
cc-by-sa | cc creativecommons | (cc|creativecommons org licenses) by sa
cc-by-nd | cc creativecommons | (cc|creativecommons org licenses) by nd
cc-by-nc | cc creativecommons | (cc|creativecommons org licenses) by nc
cc-by-nc-sa | cc creativecommons | (cc|creativecommons org licenses) by nc sa
cc-by-nc-nd | cc creativecommons | (cc|creativecommons org licenses) by nc nd
cc-by-sa | attribution | (creative commons )?attribution share ?alike
cc-by-nd | attribution | (creative commons )?attribution no ?deriv(s|atives|ative works)
cc-by-nc | attribution | (creative commons )?attribution non ?commercial
cc-by-nc-sa | attribution | (creative commons )?attribution non ?commercial share ?alike
cc-by-nc-nd | attribution | (creative commons )?attribution non ?commercial no ?deriv(s|atives?)
cc-by-sa | namensnennung | (creative commons )?namensnennung weitergabe unter gleichen bedingungen
cc-by-nc | namensnennung | (creative commons )?namensnennung nicht ?kommerziell
cc-by-nd | namensnennung | (creative commons )?namensnennung keine bearbeitung(en)?
cc-by-sa | partage | (creative commons )?attribution partage dans les mêmes conditions
cc-by-nc | commerciale | (creative commons )?attribution pas d[ ’]utilisation commerciale
cc-by-sa | atribución | (creative commons )?atribución compartir ?igual
cc-by-nc | atribución | (creative commons )?atribución no ?comercial
"""

# Sentences from license texts, which often do not include the license name.
_LICENSE_TEXT_RULES = """
mit | hereby | permission is hereby granted free of charge to any person obtaining a copy
mit | substantial | this permission notice ~ shall be included in all copies or substantial portions
x11 | consortium | name of the x consortium shall not be used in advertising
isc | fee | distribute this software for any purpose with or without fee is hereby granted
hpnd | supporting | copyright notice and this permission notice appear in supporting documentation
bsd | redistribution | redistribution and use in source and binary forms with or without
bsd | redistributions | redistributions of source code must retain the above copyright notice
bsd-3-clause | endorse | be used to endorse or promote products derived from this software
bsd-4-clause | advertising | all advertising materials mentioning features or use of this software
apache-2.0 | asf | licensed to the apache software foundation asf under one or more contributor
apache-2.0 | reproduction | terms and conditions for use reproduction and distribution
gpl | redistribute | this program is free software you can redistribute it and or modify it
lgpl | redistribute | this library is free software you can redistribute it and or modify it
gpl-3.0 | copyleft | general public license is a free copyleft license for software
agpl-3.0 | cooperation | ensure cooperation with the community in the case of network server
gfdl | invariant | with no invariant sections ~ no front cover texts
mpl-2.0 | mpl | if a copy of the mpl was not distributed with this file
epl | accompanying | the accompanying materials are made available under the terms of the eclipse
zlib | misrepresented | the origin of this software must not be misrepresented
zlib | plainly | altered source versions must be plainly marked as such
bsl-1.0 | organization | free of charge to any person or organization obtaining a copy
unlicense | unencumbered | this is free and unencumbered software released into the public domain
wtfpl | fuck | do what the fuck you want to( public license)?
beerware | beer | you can buy me a beer in return
json | evil | the software shall be used for good not evil
postgresql | fee | for any purpose without fee and without a written agreement is hereby granted
ncsa | deal | to deal with the software without restriction
openssl | openssl | includes software developed by the openssl project
ofl | font | neither the font software nor any of its individual components
fsfap | royalty | permitted in any medium without royalty provided the copyright notice
fsful | unlimited | gives unlimited permission to copy (and or )?distribute
sqlite-blessing | blessing | in place of a legal notice here is a blessing
cc0-1.0 | waived | has waived all copyright and related or neighbou?ring rights
ms-pl | governs | this license governs use of the accompanying software
unicode | unicode | obtaining a copy of the unicode data files
commons-clause | sell | the license does not grant to you the right to sell the software
blueoak-1.0.0 | everyone | this license gives everyone as much permission to work with this software
fair | instrument | usage of the works is permitted provided that this instrument is retained
verbatim | verbatim | verbatim copying and distribution of this entire (article|document)
"""

# License names without a version.
_NAME_RULES = """
gpl | general | (gnu )?general public license
gpl | gpl | gnu gpl|gpl licensed?|(under|licenses?)( the)? gpl
gpl | générale | license publique générale gnu
gpl | licencia | licencia pública general (de )?gnu
lgpl | general | (gnu )?(lesser|library) general public license
lgpl | lgpl | (gnu )?lgpl
agpl | affero | (gnu )?affero (general public license|gpl)
agpl | agpl | (gnu )?agpl
gfdl | documentation | (gnu )?free documentation license
gfdl | gfdl fdl | gfdl|gnu fdl
apache | apache | apache (software )?licensed?
mit | license licensed | mit (style )?license(d(?! under))?
mit | license licenses licensed identifier | (licenses?|identifier|licensed under( the)?) mit
mit | expat | expat license
mit | lizenz licencia | (der|die) mit lizenz|licencia mit
x11 | x11 | (mit )?x11 license
bsd | bsd | bsd (style )?licensed?
isc | isc | isc licensed?|(license|identifier) isc
mpl | mozilla | mozilla public license
npl | netscape | netscape public license
epl | eclipse | eclipse public license
edl | eclipse | eclipse distribution license
cpl | common | common public license
cpal | attribution | common public attribution license
ipl | ibm | ibm public license
cddl | distribution cddl | common development and distribution license|cddl
spl | sun | sun public license
sissl | standards | sun industry standards source license
eupl | european eupl | european union public license|eupl
artistic | artistic | (clarified )?artistic license
artistic | perl | same terms as perl itself
afl | academic | academic free license
osl | license | open software license
ecl | educational | educational community license
cecill | cecill | cecill
lppl | latex lppl | latex project public license|lppl
ofl | font | (sil )?open font license
ubuntu-font | ubuntu | ubuntu font license
ipa-font | ipa | ipa font license
zlib | zlib | zlib (libpng )?license|identifier zlib
libpng | libpng | libpng license
bsl-1.0 | boost bsl | boost software license|bsl 1 0
unlicense | unlicense | the unlicense|unlicense org|identifier unlicense
wtfpl | wtfpl | wtfpl
beerware | beerware beer | beer ?ware license
psf | python psf | python software foundation license|psf license
php | php | php license
ruby | ruby | ruby license
vim | vim | vim license
zpl | zope | zope public license
postgresql | postgresql | postgresql license
openssl | openssl ssleay | (openssl|ssleay) license
openldap | openldap | openldap public license
ncsa | ncsa | (university of illinois )?ncsa open source license
ms-pl | microsoft | microsoft public license
ms-rl | microsoft | microsoft reciprocal license
apsl | apple | apple public source license
qpl | q | q public license
rpl | reciprocal | reciprocal public license
upl | universal | universal permissive license
nasa | nasa | nasa open source agreement
w3c | w3c | w3c (software|document) (and document )?(notice and )?license
unicode | unicode | unicode (inc )?license( agreement)?
sleepycat | sleepycat | sleepycat (public )?license
freetype | freetype | freetype (project )?license
imagemagick | imagemagick | imagemagick license
blueoak-1.0.0 | oak | blue oak model license
hippocratic | hippocratic | hippocratic license
sspl | server sspl | server side public license|sspl
busl | business | business source license
fsl | functional | functional source license
elastic | elastic | elastic license
commons-clause | clause | commons clause
odbl | database odbl | open database license|odbl
odc-by | odc attribution | odc by|open data commons attribution license
pddl | dedication pddl | public domain dedication and license|odc pddl
cdla | community | community data license agreement
ogl | government | open government license
etalab | ouverte etalab | license ouverte|etalab 2 0
free-art | art | free art license|license art libre
opl | publication | open publication license
open-game | game | open game license
openrail | openrail rail | (creativeml |bigscience )?open ?rail( m)?
cc-by | attribution namensnennung | creative commons (attribution|namensnennung)
cc | commons | creative commons( public)? license|(license|licencia) creative commons
"""

# Rights statements that do not name a license.
_STATEMENT_RULES = """
public-domain | domain | (released|placed|dedicated) (in|into|to) the public domain
public-domain | domain | this (work|file|code|software|image|text) is in the public domain
public-domain | restrictions | no known copyright restrictions
public-domain | gemeinfrei | ist gemeinfrei
all-rights-reserved | reserved | all rights reserved
all-rights-reserved | vorbehalten | alle rechte vorbehalten
all-rights-reserved | droits | tous droits r[éeÉ]serv[éeÉ]s
all-rights-reserved | reservados | todos (los derechos|os direitos) reservados
all-rights-reserved | riservati | tutti i diritti (sono )?riservati
all-rights-reserved | voorbehouden | alle rechten voorbehouden
proprietary | confidential | proprietary and confidential|confidential and proprietary
proprietary | prohibited | unauthori[sz]ed (copying|reproduction|distribution) ~ ~ is ~ prohibited
proprietary | reproduced | no part of this ~ may be reproduced
proprietary | rewritten | may not be published broadcast rewritten or redistributed
proprietary | sold | software is licensed not sold
eula | agreement | end user license agreement
non-commercial | only | for ~ non ?commercial (use|purposes) only
research-only | only | for (academic|research) (use|purposes) only
no-training | training train | may not be used (for training|to train) ~ (ai|machine learning)
no-training | mining | including (those |rights )?for text and data mining
"""

# The four most common license names, in their usual wording.
PLAIN_NAME_RULES = (
    LicenseRule("gpl", ("gnu",), "gnu general public license", 0.7),
    LicenseRule("apache", ("apache",), "apache license", 0.7),
    LicenseRule("cc-by", ("cc",), "cc by", 0.7),
    LicenseRule("mit", ("license",), "mit license", 0.7),
)

RULES = (
    *parse_rules(_QUALIFIED_RULES, 1.0),
    *parse_rules(_VERSIONED_RULES, 0.9),
    *parse_rules(_LICENSE_TEXT_RULES, 0.8),
    *PLAIN_NAME_RULES,
    *parse_rules(_NAME_RULES, 0.7),
    *parse_rules(_STATEMENT_RULES, 0.4),
)
