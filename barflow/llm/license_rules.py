"""Hand-written rules for detecting licenses and rights-reserved notices.

Each line holds a label, a keyword and a regex pattern. Patterns match whole words of text normalised to
lower-case words with single spaces, so "Apache-2.0" becomes "apache 2 0". Every match of a pattern must contain
its keyword as a word. If two rules of the same priority match the same words, the earlier rule takes precedence.
"""

from typing import NamedTuple


class Rule(NamedTuple):
    # None for a rule that only suppresses overlapping matches.
    label: str | None
    keyword: str
    pattern: str
    priority: int
    confidence: float
    # A base rule's matches are also reported when a higher-priority rule overlaps them.
    base: bool = False


# Negations: phrases that mention a license without granting it.
_NEGATION_RULES = """
- licensed (?:not|never|no longer) licensed under (?:the |an? )?[^ ]+(?: general| public)?
- released (?:not|never|no longer) released (?:under|into) (?:the |an? )?[^ ]+(?: general| public)?
- covered not covered by (?:the |an? )?[^ ]+(?: general| public)?
- incompatible incompatible with (?:the |an? )?[^ ]+(?: general| public)?
- domain not (?:yet )?in the public domain
"""

# Machine-readable SPDX tags.
_SPDX_TAG_RULES = """
0bsd spdx spdx license identifier 0bsd
afl-3.0 spdx spdx license identifier afl 3 0
agpl-3.0 spdx spdx license identifier agpl 3 0(?: only| or later)?
apache-1.1 spdx spdx license identifier apache 1 1
apache-2.0 spdx spdx license identifier apache 2 0
artistic-2.0 spdx spdx license identifier artistic 2 0
bsd-2-clause spdx spdx license identifier bsd 2 clause
bsd-3-clause spdx spdx license identifier bsd 3 clause
bsd-4-clause spdx spdx license identifier bsd 4 clause
bsl-1.0 spdx spdx license identifier bsl 1 0
busl-1.1 spdx spdx license identifier busl 1 1
cc-by spdx spdx license identifier cc by [1-4] [05]
cc-by-sa spdx spdx license identifier cc by sa [1-4] [05]
cc0 spdx spdx license identifier cc0 1 0
cddl spdx spdx license identifier cddl 1 [01]
epl-1.0 spdx spdx license identifier epl 1 0
epl-2.0 spdx spdx license identifier epl 2 0
eupl spdx spdx license identifier eupl 1 [012]
gfdl spdx spdx license identifier gfdl 1 [123]
gpl-2.0 spdx spdx license identifier gpl 2 0(?: only| or later)?
gpl-3.0 spdx spdx license identifier gpl 3 0(?: only| or later)?
isc spdx spdx license identifier isc
lgpl-2.0 spdx spdx license identifier lgpl 2 0(?: only| or later)?
lgpl-2.1 spdx spdx license identifier lgpl 2 1(?: only| or later)?
lgpl-3.0 spdx spdx license identifier lgpl 3 0(?: only| or later)?
mit spdx spdx license identifier mit
mit-0 spdx spdx license identifier mit 0
mpl-1.1 spdx spdx license identifier mpl 1 1
mpl-2.0 spdx spdx license identifier mpl 2 0
ms-pl spdx spdx license identifier ms pl
ncsa spdx spdx license identifier ncsa
ofl spdx spdx license identifier ofl 1 [01]
postgresql spdx spdx license identifier postgresql
psf spdx spdx license identifier (?:psf|python) 2 0
unlicense spdx spdx license identifier unlicense
upl-1.0 spdx spdx license identifier upl 1 0
zlib spdx spdx license identifier zlib
"""

# License URLs, and sentences unique to one license.
_LICENSE_TEXT_RULES = """
cc-by creativecommons creativecommons org licenses by
cc-by-sa creativecommons creativecommons org licenses by sa
cc-by-nd creativecommons creativecommons org licenses by nd
cc-by-nc creativecommons creativecommons org licenses by nc
cc-by-nc-sa creativecommons creativecommons org licenses by nc sa
cc-by-nc-nd creativecommons creativecommons org licenses by (?:nc nd|nd nc)
cc0 creativecommons creativecommons org publicdomain zero
public-domain creativecommons creativecommons org (?:publicdomain mark|licenses publicdomain)
apache-2.0 apache apache org licenses license 2 0
agpl-3.0 gnu gnu org licenses agpl(?: 3 0)?
gpl-2.0 gnu gnu org licenses (?:old licenses )?gpl 2 0
gpl-3.0 gnu gnu org licenses gpl 3 0
lgpl-2.1 gnu gnu org licenses (?:old licenses )?lgpl 2 1
lgpl-3.0 gnu gnu org licenses lgpl 3 0
gfdl gnu gnu org (?:licenses|copyleft) fdl
mit opensource opensource org licenses? mit
isc opensource opensource org licenses? isc
bsd-2-clause opensource opensource org licenses? bsd 2 clause
bsd-3-clause opensource opensource org licenses? bsd 3 clause
mpl-2.0 mozilla mozilla org (?:en us )?mpl 2 0
epl-1.0 eclipse eclipse org legal epl v10
epl-2.0 eclipse eclipse org legal epl (?:2 0|v20)
bsl-1.0 boost boost org license 1 0
odbl opendatacommons opendatacommons org licenses odbl
odc-by opendatacommons opendatacommons org licenses by
pddl opendatacommons opendatacommons org licenses pddl
ofl ofl scripts sil org ofl
ogl nationalarchives nationalarchives gov uk doc open government licence
lppl lppl latex project org lppl
unlicense unlicense unlicense org
wtfpl wtfpl wtfpl net
mit hereby permission is hereby granted free of charge to any person obtaining a copy of this software
bsl-1.0 hereby permission is hereby granted free of charge to any person or organization obtaining a copy
ofl hereby permission is hereby granted free of charge to any person obtaining a copy of the font software
isc hereby (?:and or|and) distribute this software for any purpose with or without fee is hereby granted
hpnd hereby this software and its documentation for any purpose and without fee is hereby granted
postgresql hereby for any purpose without fee and without a written agreement is hereby granted
bsd redistribution redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause endorse be used to endorse or promote products derived from this software
bsd-4-clause advertising all advertising materials mentioning features or use of this software
zlib misrepresented the origin of this software must not be misrepresented
apache-2.0 asf licensed to the apache software foundation asf under one or more contributor license agreements
mpl-2.0 mpl if a copy of the mpl was not distributed with this file
unlicense unencumbered this is free and unencumbered software released into the public domain
cc0 waived waived all copyright and related (?:or|and) neighbou?ring rights
gfdl invariant with no invariant sections no front cover texts and no back cover texts
json evil the software shall be used for good not evil
beerware beer you can buy me a beer in return
fsfap royalty are permitted in any medium without royalty provided the copyright notice
reserved reproduced no part of this (?:book|publication|work|document|website) may be reproduced
reserved rewritten may not be published broadcast rewritten or redistributed
proprietary copying unauthori[sz]ed copying of this (?:file|software) (?:via any medium )?is strictly prohibited
"""

# License names that specify a version or variant.
_VERSIONED_NAME_RULES = """
cc-by cc cc by [1-4] [05]
cc-by-sa cc cc by sa(?: [1-4] [05])?
cc-by-nd cc cc by nd(?: [1-4] [05])?
cc-by-nc cc cc by nc(?: [1-4] [05])?
cc-by-nc-sa cc cc by nc sa(?: [1-4] [05])?
cc-by-nc-nd cc cc by nc nd(?: [1-4] [05])?
cc0 cc0 cc0 (?:1 0|license|licence|public domain)
cc0 commons creative commons (?:zero|cc0)
cc-by commons creative commons attribution
cc-by-sa commons creative commons attribution share ?alike
cc-by-nd commons creative commons attribution no ?deriv(?:s|atives|ative works)
cc-by-nc commons creative commons attribution non ?commercial
cc-by-nc-sa commons creative commons attribution non ?commercial share ?alike
cc-by-nc-nd commons creative commons attribution non ?commercial no ?deriv(?:s|atives|ative works)
cc-by namensnennung creative commons namensnennung
cc-by-sa namensnennung (?:creative commons )?namensnennung weitergabe unter gleichen bedingungen
cc-by-nd namensnennung (?:creative commons )?namensnennung keine ?bearbeitung(?:en)?
cc-by-nc namensnennung (?:creative commons )?namensnennung nicht ?kommerziell
cc-by-sa partage (?:creative commons )?attribution partage dans les mêmes conditions
cc-by-nd attribution (?:creative commons )?attribution pas de modification
cc-by-nc commerciale (?:creative commons )?attribution pas d[ ’]utilisation commerciale
cc-by commons creative commons (?:atribución|reconocimiento)
cc-by-sa commons creative commons (?:atribución|reconocimiento) compartir ?igual
cc-by-nd commons creative commons (?:atribución|reconocimiento) sin ?(?:obra ?)?derivadas?
cc-by-nc commons creative commons (?:atribución|reconocimiento) no ?comercial
gpl-1.0 general (?:gnu )?general public licen[cs]e (?:version |v ?)1(?: 0)?
gpl-2.0 general (?:gnu )?general public licen[cs]e (?:gpl )?(?:version |v ?)2(?: 0)?
gpl-3.0 general (?:gnu )?general public licen[cs]e (?:gpl )?(?:version |v ?)3(?: 0)?
gpl-2.0 gnu gnu general public license as published by the free software foundation (?:either )?version 2
gpl-3.0 gnu gnu general public license as published by the free software foundation (?:either )?version 3
gpl-2.0 gnu version 2 of the gnu general public license
gpl-3.0 gnu version 3 of the gnu general public license
gpl-2.0 gpl gpl (?:version |v ?)?2(?: 0)?
gpl-3.0 gpl gpl (?:version |v ?)?3(?: 0)?
gpl-2.0 gplv2 gplv2
gpl-3.0 gplv3 gplv3
lgpl-2.0 library (?:gnu )?library general public licen[cs]e (?:version |v ?)2(?: 0)?
lgpl-2.1 lesser (?:gnu )?lesser general public licen[cs]e (?:version |v ?)2 1
lgpl-3.0 lesser (?:gnu )?lesser general public licen[cs]e (?:version |v ?)3(?: 0)?
lgpl-2.1 lesser lesser general public license as published by the free software foundation (?:either )?version 2 1
lgpl-3.0 lesser lesser general public license as published by the free software foundation (?:either )?version 3
lgpl-2.1 lgpl lgpl (?:version |v ?)?2 1
lgpl-3.0 lgpl lgpl (?:version |v ?)?3(?: 0)?
lgpl-2.1 lgplv2 lgplv2 1
lgpl-3.0 lgplv3 lgplv3
agpl-3.0 affero (?:gnu )?affero general public licen[cs]e (?:version |v ?)3(?: 0)?
agpl-3.0 affero affero general public license as published by the free software foundation (?:either )?version 3
agpl-3.0 agpl agpl (?:version |v ?)?3(?: 0)?
agpl-3.0 agplv3 agplv3
apache-1.1 apache apache (?:software )?licen[cs]e (?:version |v ?)?1 1
apache-2.0 apache apache (?:software )?licen[cs]e (?:version |v ?)?2(?: 0)?
apache-2.0 apache apache v?2(?: 0)? licen[cs]ed?
apache-2.0 apache (?:licen[cs]e|lizenz|licencia|under|or) apache 2 0
mpl-1.1 mozilla mozilla public licen[cs]e (?:version |v ?)?1 1
mpl-2.0 mozilla mozilla public licen[cs]e (?:version |v ?)?2(?: 0)?
mpl-2.0 mpl mpl v?2 0
epl-1.0 eclipse eclipse public licen[cs]e (?:version |v ?)?1 0
epl-2.0 eclipse eclipse public licen[cs]e (?:version |v ?)?2 0
0bsd bsd (?:zero clause bsd|bsd zero clause)
bsd-2-clause bsd (?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd licen[cs]e)
bsd-3-clause bsd (?:bsd (?:3|three) clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd licen[cs]e)
bsd-4-clause bsd (?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd licen[cs]e)
mit mit (?:licen[cs]ed|released|distributed|available|published) under (?:the terms of )?(?:the |an )?mit licen[cs]e
mit-0 attribution mit no attribution
artistic-1.0 artistic artistic licen[cs]e (?:version |v ?)?1 0
artistic-2.0 artistic artistic licen[cs]e (?:version |v ?)?2 0
afl-3.0 academic academic free licen[cs]e (?:version |v ?)?3 0
osl-3.0 software open software licen[cs]e (?:version |v ?)?3 0
bsl-1.0 boost boost software licen[cs]e(?: version 1 0)?
busl-1.1 business business source licen[cs]e 1 1
elastic-2.0 elastic elastic licen[cs]e (?:version |v ?)?2(?: 0)?
ecl-2.0 educational educational community licen[cs]e (?:version |v ?)?2 0
upl-1.0 permissive universal permissive licen[cs]e
cdla-permissive permissive (?:cdla|community data license agreement) permissive
cdla-sharing sharing (?:cdla|community data license agreement) sharing
polyform-noncommercial polyform polyform non ?commercial
"""

# Names of a license or license family.
_NAME_RULES = """
mit mit (?:mit licen[cs]ed?|licen[cs]e mit|licencia mit)
mit expat expat licen[cs]e
x11 x11 x11 licen[cs]e
isc isc isc licen[cs]ed?
bsd bsd bsd (?:style )?licen[cs]ed?
apache apache apache (?:software )?licen[cs]ed?
gpl gnu gnu (?:gpl|(?:general )?public licen[cs]e)
gpl gpl (?:gpl licen[cs]ed?|under (?:the )?gpl)
gpl générale licence publique générale
gpl pública licencia pública general
lgpl general (?:gnu )?(?:lesser|library) general public licen[cs]e
lgpl lgpl lgpl
agpl affero (?:gnu )?affero (?:gpl|general public licen[cs]e)
agpl agpl agpl
gfdl documentation free documentation licen[cs]e
gfdl gfdl gfdl
gfdl dokumentation gnu lizenz für freie dokumentation
mpl mozilla mozilla public licen[cs]e
epl eclipse eclipse public licen[cs]e
cpl common common public licen[cs]e
cddl distribution common development and distribution licen[cs]e
eupl union european union public licen[cs]e
eupl eupl eupl
cecill cecill cecill(?: [bc])?
artistic perl (?:perl artistic licen[cs]e|under the same terms as perl itself)
psf python python software foundation licen[cs]e
php php php licen[cs]e
ruby ruby ruby licen[cs]e
openssl openssl openssl licen[cs]e
postgresql postgresql postgresql licen[cs]e
zlib zlib zlib (?:libpng )?licen[cs]e
zpl zope zope public licen[cs]e
ncsa ncsa ncsa open source licen[cs]e
ms-pl microsoft microsoft public licen[cs]e
ms-rl reciprocal microsoft reciprocal licen[cs]e
sspl server server side public licen[cs]e
lppl latex latex project public licen[cs]e
ofl font (?:sil )?open font licen[cs]e
w3c w3c w3c (?:software|document) (?:notice and |and document )?licen[cs]e
unicode unicode unicode (?:inc )?licen[cs]e
mulan mulan mulan (?:psl|permissive software licen[cs]e)
openrail openrail (?:creativeml |bigscience )?openrail(?: m)?
unlicense unlicense the unlicense
wtfpl wtfpl wtfpl
odbl database open database licen[cs]e
odbl odbl odbl
odc-by commons open data commons attribution licen[cs]e
pddl dedication public domain dedication and licen[cs]e
ogl government open government licen[cs]e
etalab ouverte licence ouverte
dl-de datenlizenz datenlizenz deutschland
lal art (?:licence art libre|free art licen[cs]e)
commons-clause clause commons clause
public-domain domain (?:released|placed|dedicated|is) (?:in|into|to) the public domain
public-domain gemeinfrei gemeinfrei
public-domain domaine dans le domaine public
public-domain dominio (?:de|en el) dominio público
proprietary proprietary (?:proprietary and confidential|confidential and proprietary)
proprietary agreement end user licen[cs]e agreement
non-commercial only for (?:personal (?:and )?)?non ?commercial (?:use|purposes) only
no-mining mining (?:rights for text and data mining|text and data mining (?:is )?(?:prohibited|not permitted))
reserved vorbehalten alle rechte vorbehalten
reserved droits tous droits r[éÉe]serv[éÉe]s
reserved reservados (?:todos los derechos reservados|reservados todos los derechos)
reserved direitos todos os direitos reservados
reserved riservati tutti i diritti (?:sono )?riservati
reserved voorbehouden alle rechten voorbehouden
"""

# Generic copyright or licensing notices that do not identify a specific license.
_HINT_RULES = """
creative-commons commons creative commons
creative-commons reserved some rights reserved
copyright copyright copyright (?:c |© ?)?(?:19|20)[0-9][0-9]
copyright © © (?:19|20)[0-9][0-9]
copyright urheberrechtlich urheberrechtlich geschützt
"""

_BASE_RULES = """
cc-by cc cc by
gpl license general public license
reserved reserved all rights reserved
"""


def _parse_rules(
    rules_text: str, priority: int, confidence: float, base: bool = False
) -> list[Rule]:
    fields = (line.split(" ", 2) for line in rules_text.strip().splitlines())
    return [
        Rule(None if label == "-" else label, *rest, priority, confidence, base)
        for label, *rest in fields
    ]


RULES = (
    *_parse_rules(_NEGATION_RULES, priority=6, confidence=0.0),
    *_parse_rules(_SPDX_TAG_RULES, priority=5, confidence=1.0),
    *_parse_rules(_LICENSE_TEXT_RULES, priority=4, confidence=0.95),
    *_parse_rules(_VERSIONED_NAME_RULES, priority=3, confidence=0.85),
    *_parse_rules(_NAME_RULES, priority=2, confidence=0.7),
    *_parse_rules(_BASE_RULES, priority=1, confidence=0.6, base=True),
    *_parse_rules(_HINT_RULES, priority=0, confidence=0.3),
)
