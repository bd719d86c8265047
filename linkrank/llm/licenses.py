"""Finds licence notices and copyright statements by ordered signature rules.

Each rule is a label, a priority, a keyword and a regular expression over the
text's words. Words are lower-cased and joined by single spaces, so that
punctuation and line breaks do not matter. Only rules whose keyword occurs in
the text are tried, so a keyword is a part of a word of every match. Where notices overlap, one that lies inside another of the
same or a higher priority is dropped; base notices always stay.

Defined results: a null or empty text has no notice and the score 0; repeated
documents are each reported.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank.llm.words import LETTER_WORDS, count_words, text_slices
from linkrank.sources.tables import load_table

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_SLICE_BYTES = 8 << 20

#: Notices that are reported wherever their words stand in a row.
BASE_RULES = """
cc-by     9 cc      cc by
gpl       9 general general public license
reserved  9 rights  all rights reserved
"""

#: Label, priority, keyword and expression. Full notices come before names, names before hints.
RULES = """
apache-2.0      8 apache      licensed under the apache license( version)? 2( 0)?
apache-2.0      8 apache      apache license version 2( 0)?( january 2004)?
apache-2.0      7 apache      apache( software)? licen[cs]e v?2( 0)?
apache-2.0      6 apache      apache 2( 0)?( licen[cs]ed?)?
apache-1.1      7 apache      apache( software)? licen[cs]e( version)? 1 1
apache-1.0      7 apache      apache( software)? licen[cs]e( version)? 1 0
apache          4 apache      apache( software)? licen[cs]e
mit             8 permission  permission is hereby granted free of charge to any person obtaining a copy of this software
mit             8 licen       (released|licensed|distributed|available) under the( terms of the)? mit licen[cs]e
mit             6 licen       (the )?mit licen[cs]ed?
mit-0           7 attribution mit no attribution
x11             6 licen       x11 licen[cs]e
bsd-4-clause    8 advertising all advertising materials mentioning features or use of this software
bsd-3-clause    8 endorse     may be used to endorse or promote products derived from this software
bsd-2-clause    7 binary      redistributions in binary form must reproduce the above copyright notice
bsd             7 source      redistributions of source code must retain the above copyright notice
bsd-3-clause    7 bsd         (3 clause|new|modified|revised) bsd( licen[cs]e)?
bsd-3-clause    7 bsd         bsd 3 clause( licen[cs]e)?
bsd-2-clause    7 bsd         (2 clause|simplified|freebsd) bsd( licen[cs]e)?
bsd-2-clause    7 bsd         bsd 2 clause( licen[cs]e)?
bsd-4-clause    7 bsd         (4 clause|original) bsd( licen[cs]e)?
0bsd            7 bsd         (0bsd|zero clause bsd)( licen[cs]e)?
bsd             4 bsd         bsd (style )?licen[cs]ed?
isc             8 permission  permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
isc             6 licen       isc licen[cs]e
agpl-3.0        8 affero      gnu affero general public licen[cs]e( as published by the free software foundation either)?( version| v)? ?3( 0)?
agpl            7 affero      (gnu )?affero general public licen[cs]e
agpl-3.0        6 agpl        agpl ?v?3( 0)?
lgpl-2.1        8 lesser      gnu lesser general public licen[cs]e( version| v)? ?2 1
lgpl-3.0        8 lesser      gnu lesser general public licen[cs]e( version| v)? ?3( 0)?
lgpl-2.0        8 library     gnu library general public licen[cs]e( version| v)? ?2( 0)?
lgpl            7 lesser      (gnu )?lesser general public licen[cs]e
lgpl            7 library     (gnu )?library general public licen[cs]e
lgpl-2.1        6 lgpl        lgpl ?v?2 1
lgpl-3.0        6 lgpl        lgpl ?v?3( 0)?
gpl-3.0         8 general     gnu general public licen[cs]e( version| v)? ?3( 0)?
gpl-2.0         8 general     gnu general public licen[cs]e( version| v)? ?2( 0)?
gpl-1.0         8 general     gnu general public licen[cs]e( version| v)? ?1( 0)?
gpl-2.0+        8 either      either version 2 of the licen[cs]e or at your option any later version
gpl-3.0+        8 either      either version 3 of the licen[cs]e or at your option any later version
gpl-3.0         6 gpl         (gnu )?gpl ?v?3( 0)?
gpl-2.0         6 gpl         (gnu )?gpl ?v?2( 0)?
gpl             3 gpl         gnu gpl
gfdl-1.3        8 documentation gnu free documentation licen[cs]e( version)? 1 3
gfdl-1.2        8 documentation gnu free documentation licen[cs]e( version)? 1 2
gfdl-1.1        8 documentation gnu free documentation licen[cs]e( version)? 1 1
gfdl            7 documentation (gnu )?free documentation licen[cs]e
classpath       7 classpath   classpath exception
mpl-2.0         8 mozilla     subject to the terms of the mozilla public licen[cs]e v(ersion)? ?2 0
mpl-2.0         7 mozilla     mozilla public licen[cs]e( version| v)? ?2( 0)?
mpl-1.1         7 mozilla     mozilla public licen[cs]e( version| v)? ?1 1
mpl             4 mozilla     mozilla public licen[cs]e
epl-2.0         7 eclipse     eclipse public licen[cs]e( version| v)? ?2( 0)?
epl-1.0         7 eclipse     eclipse public licen[cs]e( version| v)? ?1( 0)?
epl             4 eclipse     eclipse public licen[cs]e
edl-1.0         6 eclipse     eclipse distribution licen[cs]e
cddl-1.1        7 development common development and distribution licen[cs]e( version)? 1 1
cddl-1.0        7 development common development and distribution licen[cs]e( version)? 1 0
cddl            4 cddl        cddl( licen[cs]e)?
cpl-1.0         6 licen       common public licen[cs]e
eupl            6 european    european union public licen[cs]e
osl-3.0         6 open        open software licen[cs]e( version)? 3 0
afl-3.0         6 academic    academic free licen[cs]e
artistic-2.0    7 artistic    artistic licen[cs]e( version)? 2( 0)?
artistic        5 artistic    artistic licen[cs]e
zlib            8 altered     altered source versions must be plainly marked as such
zlib            6 licen       zlib( libpng)? licen[cs]e
libpng          6 libpng      libpng licen[cs]e
boost-1.0       7 boost       boost software licen[cs]e( version 1 0)?
unlicense       8 unencumbered this is free and unencumbered software released into the public domain
unlicense       6 unlicense   (the )?unlicense
wtfpl           6 wtfpl       wtfpl
python-2.0      6 licen       python software foundation licen[cs]e
postgresql      6 postgresql  postgresql licen[cs]e
php-3.01        6 licen       php licen[cs]e
ruby            6 licen       ruby licen[cs]e
ofl-1.1         7 licen       sil open font licen[cs]e( version 1 1)?
vim             6 licen       vim licen[cs]e
openssl         6 openssl     openssl licen[cs]e
curl            6 licen       curl licen[cs]e
ncsa            6 ncsa        (university of illinois )?ncsa open source licen[cs]e
ms-pl           6 microsoft   microsoft public licen[cs]e
ms-rl           6 microsoft   microsoft reciprocal licen[cs]e
json            7 evil        the software shall be used for good not evil
beerware        7 beer        beer ?ware licen[cs]e
bsl-1.1         7 business    business source licen[cs]e( 1 1)?
sspl-1.0        7 server      server side public licen[cs]e
elastic-2.0     7 elastic     elastic licen[cs]e( 2 0)?
commons-clause  7 commons     commons clause( licen[cs]e condition)?
rail            6 responsible responsible ai licen[cs]e
openrail        6 rail        (bigscience |creativeml )?open ?rail( m)?
odbl            7 database    open (data commons open )?database licen[cs]e
odc-by          7 attribution open data commons attribution licen[cs]e
pddl            7 dedication  public domain dedication and licen[cs]e
cc0-1.0         7 cc0         (creative commons )?cc0( 1 0)?( universal)?
cc0-1.0         7 creative    creative commons zero
cc-by-nc-nd     8 cc          cc by nc nd( [1-4] [05])?
cc-by-nc-sa     8 cc          cc by nc sa( [1-4] [05])?
cc-by-nc        7 cc          cc by nc( [1-4] [05])?
cc-by-nd        7 cc          cc by nd( [1-4] [05])?
cc-by-sa        7 cc          cc by sa( [1-4] [05])?
cc-by-nc-nd     8 creative    creative commons attribution non ?commercial no ?deriv(ative)?s?( works)?
cc-by-nc-sa     8 creative    creative commons attribution non ?commercial share ?alike
cc-by-nc        7 creative    creative commons attribution non ?commercial
cc-by-nd        7 creative    creative commons attribution no ?deriv(ative)?s?( works)?
cc-by-sa        7 creative    creative commons attribution share ?alike
cc-by-4.0       6 creative    creative commons attribution( 4 0)?( international)?( licen[cs]e)?
creative-commons 3 creative   creative commons( licen[cs]e)?
public-domain   6 domain      (released|placed|dedicated) (in|into|to) the public domain
public-domain   4 domain      (is|are) in the public domain
copyright       5 copyright   copyright( c)? (19|20)[0-9][0-9]( (19|20)[0-9][0-9])*
copyright       2 copyright   copyright (holders?|owners?|notice)
no-reproduction 5 copied      (may|must|can) not be copied
no-reproduction 5 reproduced  (may|must|can) not be reproduced
no-reproduction 5 republished (may|must|can) not be republished
no-reproduction 5 redistributed (may|must|can) not be redistributed
no-reproduction 5 prohibited  (unauthori[sz]ed|any) (use|copying|reproduction|distribution)( or (use|copying|reproduction|distribution))* (of this [a-z]+ )?is( strictly)? prohibited
with-permission 4 permission  (used|reprinted|reproduced) (with|by) permission
no-permission   5 permission  without( the)?( prior)?( express)?( written)? permission
proprietary     6 proprietary (proprietary and confidential|confidential and proprietary)
proprietary     5 proprietary proprietary licen[cs]e
non-commercial  5 commercial  (for )?non ?commercial (use|purposes)( only)?
research-only   6 research    for research (purposes|use) only
personal-use    5 personal    for personal use only
eula            6 licen       end user licen[cs]e agreement
warranty        4 warranty    without warranty of any kind( express or implied)?
warranty        4 warranties  without warranties or conditions of any kind
spdx            6 spdx        spdx licen[cs]e identifier [a-z0-9]+( [0-9]+)*
licensed        2 licensed    (this work is )?licensed under( the)?( terms of)?
licensed        1 license     (see|under) (the|this) license
cecill-2.1      7 cecill      cecill( free software licen[cs]e)?( agreement)?( version| v)? ?2 1
cecill-2.0      7 cecill      cecill( free software licen[cs]e)?( agreement)?( version| v)? ?2 0
cecill-b        7 cecill      cecill b
cecill-c        7 cecill      cecill c
cecill          5 cecill      (licence |under )?cecill( licen[cs]e)?
lppl-1.3        7 lppl        lppl( version| v)? ?1 3[ac]?
lppl            6 lppl        lppl
lppl-1.3        7 latex       latex project public licen[cs]e( version| v)? ?1 3[ac]?
lppl            6 latex       latex project public licen[cs]e
w3c             7 w3c         w3c software( notice)?( and document)?( notice)?( and)? licen[cs]e
w3c             6 w3c         w3c( document)? licen[cs]e
epl-2.0         6 epl         epl 2 0
mpl-2.0         6 mpl         mpl ?v?2 0
mpl-1.1         6 mpl         mpl ?v?1 1
gfdl            6 gfdl        (gnu )?gfdl
npl-1.1         7 netscape    netscape public licen[cs]e( version| v)? ?1 1
npl             6 netscape    netscape public licen[cs]e
ipl-1.0         6 ibm         ibm public licen[cs]e( version)?( 1 0)?
apsl-2.0        7 apple       apple public source licen[cs]e( version)? 2( 0)?
apsl            6 apple       apple public source licen[cs]e
qpl-1.0         6 public      q public licen[cs]e( version)?( 1 0)?
spl-1.0         6 sun         sun public licen[cs]e( version)?( 1 0)?
sissl           6 standards   sun industry standards source licen[cs]e
rpl-1.5         6 reciprocal  reciprocal public licen[cs]e( 1 5)?
cpal-1.0        6 attribution common public attribution licen[cs]e( version)?( 1 0)?
lpl-1.02        6 lucent      lucent public licen[cs]e( version)?( 1 02)?
nokia           6 nokia       nokia open source licen[cs]e
sleepycat       6 sleepycat   sleepycat( public)? licen[cs]e
watcom-1.0      6 watcom      (sybase )?open watcom public licen[cs]e
zpl-2.1         7 zope        zope public licen[cs]e( version)? 2 1
zpl             6 zope        zope public licen[cs]e
upl-1.0         6 universal   universal permissive licen[cs]e( version| v)?( 1 0)?
mulanpsl-2.0    6 mulan       mulan (psl|permissive software licen[cs]e)( version| v)? ?(2)?
blueoak-1.0.0   6 oak         blue oak model licen[cs]e( 1 0 0)?
efl-2.0         6 eiffel      eiffel forum licen[cs]e( version)?( 2)?
ecl-2.0         6 educational educational community licen[cs]e( version)?( 2 0)?
aal             6 assurance   attribution assurance licen[cs]e
nasa-1.3        6 nasa        nasa open source agreement( version)?( 1 3)?
oclc-2.0        6 oclc        oclc research public licen[cs]e( 2 0)?
cua-opl-1.0     6 cua         cua office public licen[cs]e
eudatagrid      6 datagrid    eu datagrid software licen[cs]e
frameworx       6 frameworx   frameworx open licen[cs]e
intel           6 intel       intel open source licen[cs]e
miros           6 miros       miros licen[cs]e
multics         6 multics     multics licen[cs]e
ntp             6 ntp         ntp licen[cs]e
hpnd            6 historical  historical permission notice and disclaimer
simpl-2.0       6 simple      simple public licen[cs]e( version)?( 2 0)?
vsl-1.0         6 vovida      vovida software licen[cs]e
tcl             6 licen       tcl( tk)? licen[cs]e
perl            6 perl        under the same terms as perl( itself)?
freetype        6 freetype    freetype (project )?licen[cs]e
ijg             6 jpeg        independent jpeg group( s)? (licen[cs]e|software)
imagemagick     6 imagemagick imagemagick licen[cs]e
info-zip        6 info        info zip licen[cs]e
bzip2           6 bzip2       bzip2 licen[cs]e
icu             6 icu         icu licen[cs]e
unicode         6 unicode     unicode (data files and software )?licen[cs]e( agreement)?( v3)?
libtiff         6 libtiff     libtiff licen[cs]e
xfree86         6 xfree86     xfree86( project)? licen[cs]e
mit-modern      6 modern      mit licen[cs]e modern variant
ms-lpl          6 microsoft   microsoft limited public licen[cs]e
oracle-bcl      6 binary      (oracle|sun) binary code licen[cs]e( agreement)?
osl             5 open        open software licen[cs]e
afl             5 academic    academic free licen[cs]e
polyform-nc     7 polyform    polyform noncommercial licen[cs]e( 1 0 0)?
polyform-sb     7 polyform    polyform small business licen[cs]e( 1 0 0)?
polyform        5 polyform    polyform [a-z]+ licen[cs]e
parity          6 parity      parity public licen[cs]e
prosperity      6 prosperity  prosperity public licen[cs]e
fsl             6 functional  functional source licen[cs]e
hippocratic     6 hippocratic hippocratic licen[cs]e
anti-996        6 996         anti 996 licen[cs]e
llama           7 llama       llama [234]( [0-9])?( version)?( community)? licen[cs]e( agreement)?
gemma           6 gemma       gemma terms of use
cern-ohl-p      7 cern        cern ohl p
cern-ohl-w      7 cern        cern ohl w
cern-ohl-s      7 cern        cern ohl s
cern-ohl        6 cern        cern open hardware licen[cs]e
tapr-ohl        6 tapr        tapr open hardware licen[cs]e
solderpad       6 solderpad   solderpad( hardware)? licen[cs]e
cdla-permissive 7 community   community data licen[cs]e agreement permissive
cdla-sharing    7 community   community data licen[cs]e agreement sharing
ogl-uk-3.0      7 government  open government licen[cs]e( version| v)? ?3 0
ogl-uk          6 government  open government licen[cs]e
crown-copyright 6 crown       crown copyright
open-game       6 game        open game licen[cs]e
open-publication 6 publication open publication licen[cs]e
open-content    6 content     open content licen[cs]e
free-art        6 art         free art licen[cs]e
design-science  6 science     design science licen[cs]e
ubuntu-font     6 ubuntu      ubuntu font licen[cs]e
bitstream-vera  6 vera        bitstream vera( fonts)? (licen[cs]e|copyright)
arphic          6 arphic      arphic public licen[cs]e
cc-by-nc-nd     7 noderivs    attribution noncommercial noderivs
cc-by-nc-sa     7 sharealike  attribution noncommercial sharealike
cc-pd-mark      6 mark        public domain mark( 1 0)?
no-known-rights 6 known       no known copyright( restrictions)?
rights-reserved 5 reserved    (some|no) rights reserved
copyright       5 ©           (copyright )?©( copyright)? (19|20)[0-9][0-9]( (19|20)[0-9][0-9])*
trade-secret    5 trade       (contains|constitutes) trade secrets
alle-rechte     6 vorbehalten alle rechte( sind)? vorbehalten
copyright-de    5 urheberrecht urheberrechtlich geschützt
copyright-de    4 urheberrecht (dem|das) urheberrecht
no-reproduction 5 nachdruck   nachdruck( auch auszugsweise)?( ist)?( nur mit genehmigung| verboten| untersagt)
no-reproduction 5 vervielf    (jede )?vervielfältigung( und verbreitung)?( ist)? (verboten|untersagt|nicht gestattet)
no-permission   5 genehmigung ohne( vorherige)?( schriftliche)? genehmigung
no-permission   5 zustimmung  ohne( vorherige)?( schriftliche)? zustimmung
with-permission 4 genehmigung mit( freundlicher)? genehmigung
licensed-de     4 lizenz      (unter|steht unter)( der)? ([a-z0-9]+ )?([a-z0-9]+ )?lizenz( veröffentlicht| lizenziert)?
licensed-de     4 lizenziert  lizenziert unter
public-domain   5 gemeinfrei  (ist|sind) gemeinfrei
creative-commons 4 commons    creative commons lizenz
cc-by-sa        6 namensnennung namensnennung weitergabe unter gleichen bedingungen
cc-by-nc        6 namensnennung namensnennung nicht kommerziell
cc-by           5 namensnennung (creative commons )?namensnennung
dl-de-by-2.0    6 datenlizenz datenlizenz deutschland( namensnennung)?( version)?( 2 0)?
non-commercial  5 gebrauch    nur für( den)? (privaten|nicht ?kommerziellen|nichtkommerziellen) gebrauch
tous-droits     6 droits      tous( les)? droits( sont)? r[ée]serv[ée]s
copyright-fr    5 auteur      prot[ée]g[ée]e?s? par le droit d auteur
no-reproduction 5 reproduction (toute )?reproduction( m[êe]me partielle)?( est)?( strictement)? interdite
no-permission   5 autorisation sans( l)? autorisation( pr[ée]alable)?( [ée]crite)?
with-permission 4 autorisation avec l( aimable)? autorisation
licensed-fr     4 licence     (sous|selon) (la )?licence
public-domain   5 domaine     (est|sont|dans) (dans )?le domaine public
etalab-2.0      6 ouverte     licence ouverte( etalab)?( version)?( 2 0)?
art-libre       6 libre       licence art libre
cc-by-sa        6 paternit    paternité partage
cc-by-sa        6 partage     attribution partage dans les m[êe]mes conditions
cc-by-nc        6 utilisation attribution pas d utilisation commerciale
non-commercial  5 usage       (pour )?usage non commercial
personal-use    5 usage       usage strictement (personnel|priv[ée])
todos-derechos  6 derechos    todos los derechos( est[áa]n)? reservados
reservados      5 derechos    (reservados todos los derechos|derechos reservados)
copyright-es    5 derechos    protegid[oa]s? por( los| las leyes de)? derechos de autor
no-reproduction 5 prohibida   (queda )?prohibida( la| su)? reproducci[óo]n( total o parcial)?
no-permission   5 autoriza    sin( la)?( previa)? autorizaci[óo]n( previa)?( por escrito)?
no-permission   5 permiso     sin( el)?( previo)? permiso( previo)?( por escrito)?
with-permission 4 permiso     con( el)? permiso de
licensed-es     4 licencia    (bajo|seg[úu]n)( la| una)? licencia
public-domain   5 dominio     (es|son|de|en)( el| del)? dominio p[úu]blico
cc-by-sa        6 reconocimiento reconocimiento compartir ?igual
cc-by-sa        6 compartir   atribuci[óo]n compartir ?igual
cc-by-nc        6 comercial   (reconocimiento|atribuci[óo]n) no ?comercial
non-commercial  5 comercial   (para )?uso no comercial
personal-use    5 personal    (para uso exclusivamente|s[óo]lo para uso) personal
"""


@dataclass(frozen=True)
class Rule:
    label: str
    priority: int
    keyword: str
    pattern: re.Pattern
    base: bool


@lru_cache
def rules() -> tuple[Rule, ...]:
    """All rules, those of higher priority first."""
    read = []
    for text, base in ((BASE_RULES, True), (RULES, False)):
        for line in text.strip().splitlines():
            label, priority, keyword, pattern = line.split(None, 3)
            case = re.NOFLAG if pattern.isascii() else re.IGNORECASE  # only A-Z are lower-cased in the texts
            read.append(Rule(label, int(priority), keyword, re.compile(f"(?<![^ ])(?:{pattern})(?![^ ])", case), base))
    return tuple(sorted(read, key=lambda rule: -rule.priority))


@lru_cache
def _keywords() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for keyword in {rule.keyword for rule in rules()}:
        found.add_word(keyword, keyword)
    found.make_automaton()
    return found


def _starts(pattern: re.Pattern, words: str) -> Iterator[tuple[int, int]]:
    """All matches, also those that overlap, as character positions."""
    match = pattern.search(words)
    while match:
        yield match.span()
        match = pattern.search(words, match.start() + 1)


def find_notices(lower: str) -> list[tuple[str, int, int, int, bool]]:
    """``(label, first word, one past the last word, priority, base)`` of a lower-case text's notices in order."""
    present = {keyword for _, keyword in _keywords().iter(lower)}
    if not present:
        return []
    words = " ".join(_WORD.findall(lower))
    spaces = [m.start() for m in re.finditer(" ", words)]
    found = []
    for rule in rules():
        if rule.keyword in present:
            for begin, end in _starts(rule.pattern, words):
                found.append((rule.label, bisect_right(spaces, begin), bisect_right(spaces, end - 1) + 1, rule.priority, rule.base))
    kept, reach = [], {}
    found.sort(key=lambda n: (n[1], -n[2], -n[3]))
    for notice in found:
        inside = any(end >= notice[2] for priority, end in reach.items() if priority >= notice[3])
        if notice[4] or not inside:
            kept.append(notice)
        if not notice[4]:
            reach[notice[3]] = max(reach.get(notice[3], 0), notice[2])
    return kept


NOTICES = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("n_words", T.LongType()),
        T.StructField(
            "notices",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("label", T.StringType()),
                        T.StructField("begin", T.LongType()),
                        T.StructField("end", T.LongType()),
                        T.StructField("priority", T.LongType()),
                        T.StructField("base", T.BooleanType()),
                    ]
                )
            ),
        ),
    ]
)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, notices`` for every ``doc_id, text`` row; notices count words from 0."""
    names = ("label", "begin", "end", "priority", "base")
    kind = pa.list_(pa.struct(list(zip(names, (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.bool_())))))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", _SLICE_BYTES):
                texts = part.column("text")
                notices = [[dict(zip(names, notice)) for notice in find_notices(text or "")] for text in pc.ascii_lower(texts).to_pylist()]
                columns = [part.column("doc_id"), pa.array(count_words(texts, LETTER_WORDS)), pa.array(notices, kind)]
                yield pa.RecordBatch.from_arrays(columns, names=NOTICES.names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(scan, NOTICES)


def license_notices(spark: SparkSession, table_dir: str) -> DataFrame:
    """Licence labels of all ``documents`` and where their base notices stand."""
    found = scan_licenses(load_table(spark, table_dir, "documents"))
    base = F.filter("notices", lambda n: n["base"])
    starts = F.transform(base, lambda n: n["begin"])
    joined = lambda notices: F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n["priority"])) / 9, F.lit(0.0)).alias("score"),
    )
