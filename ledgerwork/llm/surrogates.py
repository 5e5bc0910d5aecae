"""Personal data replaced by keyed surrogates of the same kind.

Every entity found (mail and network addresses, phone, card and social
security numbers, names after a title) is taken apart into parts in a normal
form: digits only for numbers, given and family names apart. Each part is
replaced by one made from a keyed hash of itself and put back into the format
found, so it reads the same wherever and however it is written. The distinct
parts of all texts are then compared: where two would get the same surrogate,
or one would get what is another's real value, the hash is drawn again.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwork.llm.common import stored

MALE_TITLES = "Mr|Herr|Monsieur|Señor|Sr|господин"
FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|госпожа"
_MAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-][A-Za-z0-9.-]*\.[A-Za-z]{2,}"
_NETWORK = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\d|\.\d)"
_PHONE = r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\w)|(?<![\w+])\+\d{1,3}(?:[ .-]?\d)?(?:[ .-]?\d{2,4}){3,4}(?!\w)"
# Without bracket or plus sign: groups of 3, 3 and 4 digits, or a leading 0 and groups that no date has.
_GROUPED = (
    r"(?<![\w+-])(?<!\d\.)(?:(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}|0\d(?:[ .-]\d{2}){4}|0\d{2,4}[ /-]\d{3,4}[ -]?\d{3,4})"
    r"(?![\w-]|\.\d)"
)
_SOCIAL = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
_CARD = r"(?<![\w-])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\w-])"
_INITIALS = r"(?:(?:\p{Lu}\.)+|\p{Lu}(?= \p{Lu}))"
_WORD = (
    rf"(?!(?:{MALE_TITLES}|{FEMALE_TITLES})\.? )\p{{Lu}}(?:[\p{{L}}\p{{M}}]+|(?=['’]\p{{Lu}}))"
    r"(?:['’-]\p{Lu}[\p{L}\p{M}]++)*+"
)
_PARTICLES = r"(?: (?:van|von|der|den|zu|bin|ibn|di|da)(?= ))*"
# The bound keeps a page of capitalised words from being one name.
_NAME = (
    rf"(?<!\p{{L}})(?:{MALE_TITLES}|{FEMALE_TITLES})\.?{_PARTICLES} (?:{_INITIALS} ?){{0,9}}{_WORD}"
    rf"(?:{_PARTICLES} (?:{_WORD}|{_INITIALS})){{0,9}}"
)
# Most characters begin neither a number nor a title: one look at the first one spares them the patterns.
_NUMBER = rf"(?=[\d+(])(?:{'|'.join([_NETWORK, _PHONE, _SOCIAL, _CARD, _GROUPED])})"
_TITLE_STARTS = "".join(sorted({title[0] for title in f"{MALE_TITLES}|{FEMALE_TITLES}".split("|")}))
_NUMBER_OR_NAME = rf"{_NUMBER}|(?=[{_TITLE_STARTS}]){_NAME}"
PATTERN = f"{_MAIL}|{_NUMBER_OR_NAME}"

# Given names by gender and script, and the syllables of made-up family names.
GIVEN = {
    ("male", "latin"): "Adam Bruno Carl David Emil Felix Gustav Hugo Ivan Jonas Karim Leo Martin Noel Oscar Paul",
    ("female", "latin"): "Alma Berta Clara Dora Elsa Flora Greta Hanna Ines Julia Karla Laura Maria Nora Olga Paula",
    ("male", "cyrillic"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Лев Максим Никита Олег Павел Роман Семён Юрий",
    ("female", "cyrillic"): "Алла Белла Вера Галина Дарья Елена Жанна Зоя Инна Клара Лидия Мария Нина Ольга Раиса Юлия",
}
SYLLABLES = {
    "latin": "bar cor del fen gar hol jan ker lin mor nel pol ras sel tor vin",
    "cyrillic": "бар вел гор дан зин кал лом мир нор пет рад сав тих фом шел яр",
}
# Capitals that stand for each other as initials.
ALPHABETS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "ÀÁÂÄÅÇÈÉÊËÍÎÑÓÔÖØÚÜŠŽ", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЩЭЮЯ")


def _digit(at: str) -> str:
    """SQL of the hash's byte for position ``at``."""
    return f"cast(conv(substring(_hash, ({at}) * 2 % 120 + 1, 2), 16, 10) as int)"


def _same_format(text: str) -> str:
    """SQL of ``text`` with each letter and digit replaced by another of its class."""
    return f"""array_join(transform(regexp_extract_all({text}, '(?s).', 0), (c, i) -> case
        when c between '0' and '9' then cast({_digit('i')} % 10 as string)
        when c between 'a' and 'z' then substring('abcdefghijklmnopqrstuvwxyz', {_digit('i')} % 26 + 1, 1)
        when c between 'A' and 'Z' then substring('ABCDEFGHIJKLMNOPQRSTUVWXYZ', {_digit('i')} % 26 + 1, 1)
        else c end), '')"""


def _check_sum(text: str) -> str:
    """SQL of a card number's check sum: every second digit from the right doubled, its digits added."""
    digits = f"reverse(regexp_extract_all({text}, '[0-9]', 0))"
    return f"""aggregate(transform({digits}, (c, i) -> if(i % 2 = 0, cast(c as int),
        cast(c as int) * 2 div 10 + cast(c as int) * 2 % 10)), 0L, (s, x) -> s + x)"""


def _parts() -> str:
    """SQL of the parts ``kind, norm, piece`` of an entity ``value``; its pieces joined are the value."""
    digits = "regexp_replace(value, '[^0-9]', '')"
    script = r"if(x rlike '\\p{IsCyrillic}', 'cyrillic', 'latin')"
    words = r"regexp_extract_all(regexp_replace(value, '^[^ ]+', ''), ' ?(?:(?:\\p{Lu}[.])+|[^ .]+)', 0)"
    initials = r"x rlike '^ ?(\\p{Lu}[.]|\\p{Lu}$)'"
    last = f"array_max(transform({words}, (x, i) -> if({initials}, -1, i)))"
    return f"""case
        when value like '%@%' then array(struct('mail' as kind, lower(value) as norm, value as piece))
        when value rlike '^({MALE_TITLES}|{FEMALE_TITLES})[. ]' then concat(
            array(struct('kept' as kind, '' as norm, regexp_extract(value, '^[^ ]+', 0) as piece)),
            transform({words}, (x, i) -> struct(case
                when {initials} then 'initials'
                when x rlike '^ ?\\\\p{{Ll}}' then 'kept'
                when i = {last} then concat('family ', {script})
                else concat('given ', if(value rlike '^({MALE_TITLES})[. ]', 'male ', 'female '), {script}) end as kind,
                lower(trim(x)) as norm, x as piece)))
        when value rlike '^[0-9]{{1,3}}([.][0-9]{{1,3}}){{3}}$' then array(struct('network' as kind, value as norm, value as piece))
        when value rlike '^[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}$' then array(struct('social' as kind, {digits} as norm, value as piece))
        when value rlike '^[+(]' or length({digits}) < 13 then array(struct('phone' as kind, case
            when {digits} rlike '^1[0-9]{{10}}$' then substring({digits}, 2)
            when value like '+%' then concat('+', {digits}) else {digits} end as norm, value as piece))
        else array(struct('card' as kind, {digits} as norm, value as piece)) end"""


def _replacement() -> str:
    """SQL of a part's surrogate in normal form, by its ``kind``, from its ``norm``, ``_hash`` and ``attempt``."""
    names = []
    for script in ("cyrillic", "latin"):
        parts = "array('" + "', '".join(SYLLABLES[script].split()) + "')"

        def made(last: str, parts: str = parts) -> str:
            return f"array_join(transform(sequence(1, {last}), (x, i) -> {parts}[{_digit('i + 3')} % 16]), '')"

        names.append(f"when kind = 'family {script}' then {made('3 + attempt')}")
        for gender in ("male", "female"):
            given = "array('" + "', '".join(GIVEN[gender, script].lower().split()) + "')"
            more = f"if(attempt = 0, '', {made('greatest(attempt, 1)')})"
            names.append(f"when kind = 'given {gender} {script}' then concat({given}[{_digit('1')} % 16], {more})")
    tail = f"concat(substring(norm, 1, 1), {_same_format('substring(norm, 2, length(norm) - 2)')})"
    longer = "repeat('0', attempt div 8)"
    last = f"pmod({_check_sum('norm')} - ({_check_sum(f'concat({tail}, 0)')}), 10)"
    return f"""case
        when kind = 'mail' then concat({_same_format("concat(regexp_extract(norm, '^[^@]+', 0), repeat('a', attempt div 2))")}, '@',
            {_same_format("regexp_extract(norm, '@(.*)[.][^.]+$', 1)")}, regexp_extract(norm, '[.][^.]+$', 0))
        {' '.join(names)}
        when kind = 'network' then
            concat_ws('.', transform(sequence(0, 3), (x, i) -> cast({_digit('i')} % 254 + 1 as string)))
        when norm like '+%' then concat(substring(norm, 1, 2), {_same_format(f'concat(substring(norm, 3), {longer})')})
        when kind = 'card' then concat({tail}, cast({last} as string))
        else {_same_format(f'concat(norm, {longer})')} end"""


def _formatted() -> str:
    """SQL of ``surrogate`` written as ``piece`` is: its letter case, or its separators and a leading 1 outside ``norm``."""
    digits, size = "regexp_replace(surrogate, '[^0-9]', '')", "length(regexp_replace(norm, '[^0-9]', ''))"
    extra = f"(length(regexp_replace(piece, '[^0-9]', '')) - {size})"
    place = f"(length(regexp_replace(substring(piece, 1, i + 1), '[^0-9]', '')) - {extra})"
    return f"""case
        when kind = 'mail' then array_join(zip_with(regexp_extract_all(surrogate, '(?s).', 0),
            regexp_extract_all(piece, '(?s).', 0), (c, p) -> if(p between 'A' and 'Z', upper(c), c)), '')
        when kind = 'network' then surrogate
        when kind like 'given%' or kind like 'family%' then concat(if(piece like ' %', ' ', ''),
            if(piece = upper(piece), upper(surrogate), initcap(surrogate)))
        else concat(array_join(transform(regexp_extract_all(piece, '(?s).', 0), (c, i) ->
            if(c between '0' and '9' and {place} > 0, substring({digits}, {place}, 1), c)), ''), substring({digits}, {size} + 1)) end"""


def _other_initials(piece: str, key: str) -> Column:
    """``piece`` with each capital moved on in its alphabet by a step that ``key`` sets; different ones stay different."""
    step = int(hashlib.sha256(key.encode()).hexdigest(), 16)
    moved = [a[n:] + a[:n] for a in ALPHABETS for n in [1 + step % (len(a) - 1)]]
    return F.translate(piece, "".join(ALPHABETS), "".join(moved))


def _with_surrogates(parts: DataFrame, key: str) -> DataFrame:
    mixed = F.concat_ws("|", F.lit(key), "kind", "norm", F.col("attempt").cast("string"))
    hashed = F.concat(F.sha2(mixed, 256), F.sha2(F.reverse(mixed), 256))
    ready = parts.select("kind", "norm", "attempt", hashed.alias("_hash"))
    return ready.select("kind", "norm", "attempt", F.expr(_replacement()).alias("surrogate"))


def _drawn(parts: DataFrame, key: str) -> DataFrame:
    """``kind, norm, surrogate`` of every distinct part; within a kind no two share one, and none is a real part."""
    drawn = stored(_with_surrogates(parts.withColumn("attempt", F.lit(0)), key), "surrogates")
    while True:
        shared = drawn.groupBy("kind", "surrogate").agg(F.count(F.lit(1)).alias("n"), F.min("norm").alias("keeper"))
        real = drawn.select("kind", F.col("norm").alias("surrogate"), F.lit(True).alias("real"))
        clash = shared.join(real, ["kind", "surrogate"], "left").where("n > 1 or real")
        again = drawn.join(clash, ["kind", "surrogate"]).where("real or norm != keeper").select("kind", "norm", "attempt")
        again = stored(again.withColumn("attempt", F.col("attempt") + 1), "surrogates_again")
        if again.isEmpty():
            return drawn.select("kind", "norm", "surrogate")
        kept = drawn.join(again, ["kind", "norm"], "left_anti")
        drawn = stored(kept.unionByName(_with_surrogates(again, key)), "surrogates")


def distinct_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``value, surrogate`` of every distinct ``value``; only spellings of one entity share parts, and none is a real value.

    Where a format has hardly a free value left, such as one-letter mail
    addresses, repeated draws make the surrogate longer.
    """
    parts = stored(entities.select("value", F.posexplode(F.expr(_parts())).alias("at", "part")).select("value", "at", "part.*"), "surrogates_parts")
    hidden = parts.where("kind not in ('kept', 'initials')")
    chosen = _drawn(hidden.select("kind", "norm").distinct(), key)
    rest = parts.where("kind in ('kept', 'initials')").select(
        "value", "at", F.when(F.col("kind") == "kept", F.col("piece")).otherwise(_other_initials("piece", key)).alias("new")
    )
    new = hidden.join(chosen, ["kind", "norm"]).select("value", "at", F.expr(_formatted()).alias("new")).unionByName(rest)
    ordered = F.array_sort(F.collect_list(F.struct("at", "new")))
    return new.groupBy("value").agg(ordered.alias("_new")).select("value", F.array_join("_new.new", "").alias("surrogate"))


def with_surrogates(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """The rows of ``docs`` with the personal data in ``text`` replaced, and ``n_replaced``.

    Surrogates keep an entity's kind and format: separators, length and letter
    case, a card's check sum, a mail address's last domain part, a phone
    number's leading digit after a plus sign, and a name's title, gender and
    script. A number in other separators, and a given or family name alone or
    with others, get equal surrogates in all texts, different ones different
    surrogates. A name ends after nine initials and ten further words; the rest
    of a longer run of capitalised words stays. Whoever lacks ``key`` cannot
    recompute the surrogates. Texts without
    personal data, null and empty ones stay as they are; an existing column
    ``n_replaced`` is overwritten.
    """
    columns = [c for c in docs.columns if c != "n_replaced"]
    # Columns go by their place, so that none clashes with those made here.
    plain = docs.select(*columns).toDF(*(f"c{i}" for i in range(len(columns))))
    names, body = plain.columns, f"c{columns.index(text)}"
    mail = F.col(body).contains("@") & F.col(body).rlike(_MAIL)
    has = F.coalesce(mail | F.col(body).rlike(_NUMBER_OR_NAME), F.lit(False))
    found = stored(
        plain.where(has).withColumn("row", F.monotonically_increasing_id()).withColumn(
            "found", F.regexp_extract_all(body, F.lit(PATTERN), F.lit(0))
        ),
        "surrogates_texts",
    )
    uses = found.select("row", F.posexplode("found").alias("at", "value"))
    # Written first, so that Spark can split the join where one value is in very many texts.
    chosen = stored(distinct_surrogates(uses.select("value").distinct(), key), "surrogates_chosen")
    new = uses.join(chosen, "value").groupBy("row").agg(F.array_sort(F.collect_list(F.struct("at", "surrogate"))).alias("new"))
    pieces = F.zip_with(
        F.split(body, PATTERN, -1), F.col("new.surrogate"), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))
    )
    replaced = found.join(new, "row").withColumn(body, F.array_join(pieces, "")).select(*names, F.size("found").cast("long"))
    rest = plain.where(~has).select(*names, F.lit(0).cast("long"))
    return replaced.toDF(*columns, "n_replaced").unionByName(rest.toDF(*columns, "n_replaced"))
