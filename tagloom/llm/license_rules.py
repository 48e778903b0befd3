"""Hand-written license detection rules, grouped into tiers from strongest to weakest evidence.

Each rule is a line of the form ``label : keywords : pattern``. Patterns match normalized text
(lowercase words joined by single spaces), so "Version 2.0" becomes ``version 2 0``. The ``V`` macro
matches an optional version prefix, and ``GAP`` matches up to eight words. Every match must contain
one of the rule's keywords as a whole word. The label ``-`` marks a false positive to suppress.
Labels follow SPDX identifiers.
"""

DISCLAIMERS = """
- : not : not (?:licen[cs]ed|released|distributed|available) under (?:the |a )?(?:[^ ]+ ){0,4}?licen[cs]e
- : not : not (?:licen[cs]ed|released|distributed|available) under (?:the )?[al]?gpl(?:v[23])?
- : longer : no longer (?:licen[cs]ed|available) under (?:the )?(?:[^ ]+ ){0,4}?licen[cs]e
- : domain : not (?:yet )?in the public domain
- : domain : public domain (?:name|server|controller|registry)s?
- : incompatible : incompatible with the (?:gnu )?(?:[al]?gpl(?:v[23])?|general public license)
- : plate plates : (?:mit|apache) license plates?
- : mail email : cc by (?:e )?(?:mail|email)
"""

LICENSE_TEXTS = """
mit : hereby : permission is hereby granted free of charge to any person obtaining a copy of this
mit : substantial : shall be included in all copies or substantial portions of the software
isc : fee : permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted provided
0bsd : fee : for any purpose with or without fee is hereby granted the software is provided
hpnd : documentation : distribute this software and its documentation for any purpose and without fee
bsd : redistribution : redistribution and use in source and binary forms with or without modification
bsd-3-clause : endorse : may be used to endorse or promote products derived from this software
bsd-4-clause : advertising : all advertising materials mentioning features or use of this software
apache-2.0 : compliance : you may not use this file except in compliance with the license
apache-2.0 : asf : licensed to the apache software foundation asf under one or more
apache-1.1 : apache : this product includes software developed by the apache software foundation
gpl : redistribute : redistribute it and or modify it under the terms of the gnu general
gpl-1.0 : february : gnu general public license version 1 february 1989
gpl-2.0 : june : gnu general public license version 2 june 1991
gpl-3.0 : june : gnu general public license version 3 29 june 2007
gpl-3.0 : copyleft : the gnu general public license is a free copyleft license for software
lgpl-2.0 : june : gnu library general public license version 2 june 1991
lgpl-2.1 : february : gnu lesser general public license version 2 1 february 1999
lgpl-3.0 : june : gnu lesser general public license version 3 29 june 2007
agpl-3.0 : affero : gnu affero general public license version 3 19 november 2007
gfdl : invariant : with no invariant sections no front cover texts and no back cover texts
mpl-2.0 : mpl : if a copy of the mpl was not distributed with this file
mpl-1.1 : mozilla : contents of this file are subject to the mozilla public license version 1 1
epl : eclipse : accompanying program is provided under the terms of this eclipse public
cddl : cddl : include this cddl header in each file
bsl-1.0 : organization : free of charge to any person or organization obtaining a copy of the software
zlib : misrepresented : the origin of this software must not be misrepresented
unlicense : unencumbered : free and unencumbered software released into the public domain
wtfpl : fuck : you just do what the fuck you want to
beerware : beer : you can buy me a beer in return
json : evil : the software shall be used for good not evil
ofl-1.1 : font : to any person obtaining a copy of the font software
postgresql : agreement : without fee and without a written agreement is hereby granted
ncsa : restriction : to deal with the software without restriction
x11 : consortium : the name of the x consortium shall not be used in advertising
openssl : openssl : this product includes software developed by the openssl project
php : php : this product includes php software freely available from
artistic : perl : under the same terms as (?:the )?perl(?: 5)?(?: programming language system)? itself
ruby : ruby : under the same terms as ruby(?: itself)?
fsfap : royalty : are permitted in any medium without royalty provided the copyright notice
fsful : unlimited : free software foundation gives unlimited permission to copy
blessing : blessing : in place of a legal notice here is a blessing
cc0-1.0 : waived : has waived all copyright and related or neighbou?ring rights
unicode : unicode : to any person obtaining a copy of the unicode data files
fair : instrument : usage of the works is permitted provided that this instrument is retained
lppl : lppl : this work has the lppl maintenance status
"""

IDENTIFIERS = """
mit : spdx : spdx license identifier mit
isc : spdx : spdx license identifier isc
0bsd : spdx : spdx license identifier 0bsd
zlib : spdx : spdx license identifier zlib
unlicense : spdx : spdx license identifier unlicense
apache-2.0 : spdx : spdx license identifier apache 2 0
bsl-1.0 : spdx : spdx license identifier bsl 1 0
mit : opensource : opensource org licenses? mit
isc : opensource : opensource org licenses? isc
apache-2.0 : apache : apache org licenses license 2 0
gpl : gnu : gnu org (?:licenses|copyleft) gpl
lgpl : gnu : gnu org (?:licenses lgpl|copyleft lesser)
agpl : gnu : gnu org licenses agpl
gfdl : gnu : gnu org (?:licenses|copyleft) fdl
gpl-2.0 : gnu : gnu org licenses (?:old licenses )?gpl 2 0
gpl-3.0 : gnu : gnu org licenses gpl 3 0
lgpl-2.1 : gnu : gnu org licenses (?:old licenses )?lgpl 2 1
lgpl-3.0 : gnu : gnu org licenses lgpl 3 0
agpl-3.0 : gnu : gnu org licenses agpl 3 0
mpl-2.0 : mozilla : mozilla org (?:en us )?mpl 2 0
epl-1.0 : eclipse : eclipse org legal epl v10
epl-2.0 : eclipse : eclipse org legal epl (?:2 0|v20)
bsl-1.0 : boost : boost org license 1 0 txt
unlicense : unlicense : unlicense org
wtfpl : wtfpl : wtfpl net
ofl : sil : scripts sil org ofl
odbl-1.0 : opendatacommons : opendatacommons org licenses odbl
odc-by-1.0 : opendatacommons : opendatacommons org licenses by
pddl-1.0 : opendatacommons : opendatacommons org licenses pddl
cc-by : creativecommons : creativecommons org licenses by
cc-by-sa : creativecommons : creativecommons org licenses by sa
cc-by-nd : creativecommons : creativecommons org licenses by nd
cc-by-nc : creativecommons : creativecommons org licenses by nc
cc-by-nc-sa : creativecommons : creativecommons org licenses by nc sa
cc-by-nc-nd : creativecommons : creativecommons org licenses by nc nd
cc0-1.0 : creativecommons : creativecommons org publicdomain zero
public-domain : creativecommons : creativecommons org publicdomain mark
"""

NAMES = """
gpl-1.0 : general : (?:gnu )?general public licen[cs]e V1
gpl-2.0 : general : (?:gnu )?general public licen[cs]e (?:gpl )?V2
gpl-3.0 : general : (?:gnu )?general public licen[cs]e (?:gpl )?V3
gpl-2.0 : foundation : public license as published by the free software foundation (?:either )?V2(?! 1)
gpl-3.0 : foundation : public license as published by the free software foundation (?:either )?V3
gpl-2.0 : gpl gplv2 gpl2 : (?:gnu )?(?:gpl V2|gplv?2)
gpl-3.0 : gpl gplv3 gpl3 : (?:gnu )?(?:gpl V3|gplv?3)
gpl : gnu : gnu (?:general public licen[cs]e|public licen[cs]e|gpl)
gpl : publique : licence publique générale(?: gnu)?
gpl : licencia : licencia pública general(?: de)?(?: gnu)?
gpl : lizenz : allgemeinen? öffentlichen? (?:gnu )?lizenz
lgpl : lesser library : (?:gnu )?(?:lesser|library) general public licen[cs]e
lgpl-2.0 : library : (?:gnu )?library general public licen[cs]e GAPV2
lgpl-2.1 : lesser : (?:gnu )?lesser general public licen[cs]e GAPV2 1
lgpl-3.0 : lesser : (?:gnu )?lesser general public licen[cs]e GAPV3
lgpl-2.1 : lgpl lgplv2 : (?:gnu )?(?:lgpl V2|lgplv2) 1
lgpl-3.0 : lgpl lgplv3 : (?:gnu )?(?:lgpl V3|lgplv3)
agpl : affero : (?:gnu )?affero (?:general public licen[cs]e|gpl)
agpl-3.0 : affero : (?:gnu )?affero (?:general public licen[cs]e|gpl) GAPV3
agpl-3.0 : agpl agplv3 : (?:gnu )?(?:agpl V3|agplv3)
gfdl : documentation : gnu free documentation licen[cs]e
gfdl-1.2 : documentation : gnu free documentation licen[cs]e V1 2
gfdl-1.3 : documentation : gnu free documentation licen[cs]e V1 3
apache : apache : apache (?:software )?licen[cs]e
apache : apache : (?:licencia|licence) apache|apache lizenz
apache-1.1 : apache : apache (?:software )?licen[cs]e V1 1
apache-2.0 : apache : apache (?:software )?licen[cs]e V2(?: 0)?
apache-2.0 : apache : apache V2(?: 0)? licen[cs]ed?
mit : mit : mit (?:x11 |expat )?licen[cs]ed?
mit : mit : (?:licencia|licence|license|licensed under) mit
mit : expat : expat licen[cs]e
mit-0 : mit : mit (?:no attribution|0) licen[cs]e
bsd : bsd : bsd (?:style )?licen[cs]ed?
0bsd : bsd : (?:zero clause bsd|bsd zero clause)(?: license)?
bsd-2-clause : bsd : (?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd)(?: license)?
bsd-3-clause : bsd : (?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: license)?
bsd-3-clause : bsd : (?:new|revised|modified) bsd licen[cs]e
bsd-4-clause : bsd : (?:bsd (?:4|four) clause|(?:4|four) clause bsd)(?: license)?
bsd-2-clause : freebsd : freebsd licen[cs]e
isc : isc : isc licen[cs]ed?
mpl : mozilla : mozilla public licen[cs]e
mpl-1.1 : mozilla mpl : (?:mozilla public licen[cs]e|mpl) V1 1
mpl-2.0 : mozilla mpl : (?:mozilla public licen[cs]e|mpl) V2 0
npl : netscape : netscape public licen[cs]e
epl : eclipse : eclipse public licen[cs]e
epl-1.0 : eclipse epl : (?:eclipse public licen[cs]e|epl) V1 0
epl-2.0 : eclipse epl : (?:eclipse public licen[cs]e|epl) V2 0
bsd-3-clause : eclipse : eclipse distribution licen[cs]e
cpl-1.0 : common : common public licen[cs]e
cpal-1.0 : attribution : common public attribution licen[cs]e
ipl-1.0 : ibm : ibm public licen[cs]e
cddl : distribution : common development and distribution licen[cs]e
cddl-1.0 : cddl : cddl V1 0
cddl-1.1 : cddl : cddl V1 1
eupl : european : european union public licen[cs]e
eupl-1.1 : eupl : eupl V1 1
eupl-1.2 : eupl : eupl V1 2
cecill : cecill : cecill (?:free software )?licen[cs]e|licence cecill
cecill-b : cecill : (?:licence )?cecill b
cecill-c : cecill : (?:licence )?cecill c
artistic-1.0 : artistic : artistic licen[cs]e V1 0
artistic-2.0 : artistic : artistic licen[cs]e V2 0
artistic : artistic : (?:perl|clarified) artistic licen[cs]e
afl : academic : academic free licen[cs]e
osl : software : open software licen[cs]e
ecl : educational : educational community licen[cs]e
apsl : apple : apple public source licen[cs]e
ms-pl : microsoft : microsoft public licen[cs]e
ms-rl : microsoft : microsoft reciprocal licen[cs]e
upl-1.0 : permissive : universal permissive licen[cs]e
bsl-1.0 : boost : boost software licen[cs]e
busl-1.1 : business : business source licen[cs]e
sspl-1.0 : server : server side public licen[cs]e
elastic-2.0 : elastic : elastic licen[cs]e V2(?: 0)?
polyform-noncommercial : polyform : polyform non ?commercial
polyform-small-business : polyform : polyform small business
commons-clause : clause : commons clause licen[cs]e condition
hippocratic : hippocratic : hippocratic licen[cs]e
blueoak-1.0.0 : oak : blue oak model licen[cs]e
mulanpsl : mulan : mulan (?:permissive software licen[cs]e|psl)
zlib : zlib : zlib (?:libpng )?licen[cs]e
zpl : zope : zope public licen[cs]e
psf-2.0 : python : python software foundation licen[cs]e
php : php : php licen[cs]e
ruby : ruby : ruby (?:s )?licen[cs]e
postgresql : postgresql : postgresql licen[cs]e
openssl : openssl : openssl licen[cs]e
oldap : openldap : openldap public licen[cs]e
sleepycat : sleepycat : sleepycat (?:public )?licen[cs]e
ncsa : ncsa : ncsa open source licen[cs]e
nasa-1.3 : nasa : nasa open source agreement
qpl-1.0 : q : q public licen[cs]e
rpl : reciprocal : reciprocal public licen[cs]e
spl-1.0 : sun : sun public licen[cs]e
erlpl-1.1 : erlang : erlang public licen[cs]e
lppl : latex : latex project public licen[cs]e
w3c : w3c : w3c (?:software|document) (?:notice and |and document )?licen[cs]e
vim : vim : vim licen[cs]e
ofl : font : (?:sil )?open font licen[cs]e
ofl-1.1 : font : (?:sil )?open font licen[cs]e V1 1
ubuntu-font-1.0 : ubuntu : ubuntu font licen[cs]e
wtfpl : fuck : do what the fuck you want to public licen[cs]e
beerware : beerware beer : beer ?ware licen[cs]e
unlicense : unlicense : the unlicense
cc-by : cc : cc by
cc-by-sa : cc : cc by sa
cc-by-nd : cc : cc by nd
cc-by-nc : cc : cc by nc
cc-by-nc-sa : cc : cc by nc sa
cc-by-nc-nd : cc : cc by nc nd
cc-by : commons : creative commons attribution
cc-by-sa : commons : creative commons attribution share ?alike
cc-by-nd : commons : creative commons attribution no ?deriv(?:s|atives|ative works)
cc-by-nc : commons : creative commons attribution non ?commercial
cc-by-nc-sa : commons : creative commons attribution non ?commercial share ?alike
cc-by-nc-nd : commons : creative commons attribution non ?commercial no ?deriv(?:s|atives|ative works)
cc-by : commons : creative commons (?:namensnennung|atribución|reconocimiento|paternité)
cc-by-sa : namensnennung : (?:creative commons )?namensnennung weitergabe unter gleichen bedingungen
cc-by-nc : namensnennung : (?:creative commons )?namensnennung nicht ?kommerziell
cc-by-sa : atribución : (?:creative commons )?atribución compartir ?igual
cc-by-nc : atribución : (?:creative commons )?atribución no ?comercial
cc-by-sa : partage : (?:creative commons )?attribution partage dans les mêmes conditions
cc-by-nc : commerciale : (?:creative commons )?attribution pas d utilisation commerciale
cc0-1.0 : cc0 : cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?
cc0-1.0 : commons : creative commons zero
odbl-1.0 : database : open database licen[cs]e
odc-by-1.0 : commons : open data commons attribution licen[cs]e
pddl-1.0 : dedication : public domain dedication and licen[cs]e
cdla-permissive : permissive : (?:community data license agreement|cdla) permissive
cdla-sharing : sharing : (?:community data license agreement|cdla) sharing
ogl : government : open government licen[cs]e
etalab : ouverte : licence ouverte
dl-de : datenlizenz : datenlizenz deutschland
lal : art : free art licen[cs]e|licence art libre
opubl-1.0 : publication : open publication licen[cs]e
openrail : openrail rail : (?:creativeml|bigscience|bigcode) open ?rail
public-domain : domain : (?:released|placed|dedicated) (?:in|into|to) the public domain
public-domain : domain : this (?:work|file|image|text|code) is in the public domain
"""

HINTS = """
all-rights-reserved : reserved : all rights (?:are )?reserved
all-rights-reserved : vorbehalten : alle rechte vorbehalten
all-rights-reserved : réservés : tous droits réservés
all-rights-reserved : reservados : todos (?:los derechos|os direitos) reservados
all-rights-reserved : riservati : tutti i diritti (?:sono )?riservati
all-rights-reserved : voorbehouden : alle rechten voorbehouden
proprietary : confidential : proprietary and confidential|confidential and proprietary
proprietary : prohibited : unauthori[sz]ed (?:copying|reproduction|distribution) GAPprohibited
proprietary : reproduced : no part of this GAPmay be reproduced
proprietary : permission : may not be (?:reproduced|copied|redistributed) GAPwritten permission
proprietary : agreement : end user licen[cs]e agreement
non-commercial : commercial noncommercial : for non ?commercial (?:use|purposes) only
non-commercial : personal : for personal use only
research-only : research : for (?:academic )?research (?:use|purposes) only
no-model-training : train : (?:may|must) not be used to train
no-model-training : mining : text and data mining GAP(?:prohibited|reserved)
creative-commons : commons : creative commons licen[cs]e
creative-commons : reserved : some rights reserved
public-domain : gemeinfrei : gemeinfrei
public-domain : domaine : dans le domaine public
public-domain : dominio : (?:de|en el) dominio público
gpl : gpl : under (?:the )?gpl|gpl licen[cs]ed?
lgpl : lgpl : lgpl
agpl : agpl : agpl
gfdl : gfdl : gfdl
odbl-1.0 : odbl : odbl
wtfpl : wtfpl : wtfpl
"""

# (rules, match confidence) pairs, in descending order of priority.
TIERS = (
    (DISCLAIMERS, 0.0),
    (LICENSE_TEXTS, 0.98),
    (IDENTIFIERS, 0.95),
    (NAMES, 0.85),
    (HINTS, 0.6),
)

MACROS = {"GAP": r"(?:[^ ]+ ){0,8}?", "V": r"(?:version |ver |v ?)?"}

# Exact phrases that are always counted as mentions, regardless of the rules above.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
