"""Personal data and secrets replaced by surrogates of the same kind.

Every entity gets one surrogate for the whole table, drawn from a keyed hash:
the same person, number or address stays recognisably the same, in the same
format, without being the original.  Different entities keep different
surrogates; clashes are found over all documents and drawn again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from journalstate.llm.components import staged

# What introduces a secret and a name; it stays.  Further parts may follow in the
# name of a secret, as in ``secret_access_key`` and ``tokenValue``.
SECRET_NAME = (
    r"""(?i:password|passwd|secret|token|api[_-]?key)(?:[_-][A-Za-z0-9]++|[A-Z][a-z0-9]++)*+"""
    r"""["']? {0,2}[=:] {0,2}["']?"""
)
FEMALE_TITLE = r"\b(?:Mrs|Ms|Miss|Frau|Mme|Madame|Sra|Señora)\.? "
TITLE = r"\b(?:Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Mme|Monsieur|Madame|Sr|Sra|Señor|Señora)\.? "
# After a title that both use, a given name with this ending counts as a woman's.
OPEN_TITLE = r"\b(?:Dr|Prof)\.? "
# A secret that is masked already, one sign repeated, is none.
_MASK = r"""(?<mask>[^\p{L}\p{N}\s])\k<mask>{3,}+[.)\]}>]*+(?![^\s"'=:,;])"""
# What counts as an entity; where two fit, the first one does.
PATTERNS = {
    "secret": rf"""{SECRET_NAME}(?!{_MASK})[^\s"'=:,;]{{6,}}""",
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "access_key": r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b",
    "ip": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\w)",
    # Book numbers, which begin with 978 or 979 and have 13 digits, are none.
    "card": r"(?<![\w-])(?!97[89](?:[ -]?\d){10}(?![ -]?\d))\d(?:[ -]?\d){12,18}(?!\w)",
    # With a country code, an area code in brackets, a leading zero or the groups 3-3-4; other numbers are counts or dates.
    "phone": r"(?<![\w+.-])(?:\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){1,3}|\(\d{2,4}\)(?:[ .-]?\d{2,4}){2,3}"
    r"|0\d{1,4}[ /-]\d{3,4}(?:[ -]?\d{2,4}){1,2}|\d{3}[ .-]\d{3}[ .-]\d{4})(?!\w)",
    "name": TITLE + r"\p{Lu}\p{L}+(?:[ -]\p{Lu}\p{L}+)*",
}
# All of them in one, each tried only where its first character can stand: secrets
# also inside a word, the others at the start of one.
_ANY_OF = lambda *kinds: "|".join(f"(?:{PATTERNS[k]})" for k in kinds)
ENTITY = (
    rf"(?=[apstAPST]){PATTERNS['secret']}"
    rf"|(?<![A-Za-z0-9_])(?:{_ANY_OF('email')}|(?=[ADFHMPS0-9+(])(?:{_ANY_OF('access_key', 'ip', 'card', 'phone', 'name')}))"
)
FEMALE_NAMES = ("Anna", "Clara", "Elena", "Emma", "Julia", "Laura", "Maria", "Nina", "Sara", "Sofia")
MALE_NAMES = ("Adam", "Daniel", "David", "Felix", "Jonas", "Leon", "Martin", "Oscar", "Paul", "Simon")
# Draws that keep an entity's length; each further one adds a character.
SAME_LENGTH_DRAWS = 4


def _kind(shown: Column) -> Column:
    """The kind of an entity that its own characters tell; the others follow from the words before them."""
    return (
        F.when(shown.contains("@"), "email")
        .when(shown.rlike("^(?:AKIA|ASIA)[A-Z0-9]{16}$"), "access_key")
        .when(shown.rlike(r"^\d{1,3}(?:\.\d{1,3}){3}$"), "ip")
        .when(shown.rlike(r"^\d(?:[ -]?\d){12,18}$"), "card")
        .when(shown.rlike(r"^[+(\d][\d .()/-]+$"), "phone")
        .otherwise("secret")
    )


def _found(docs: DataFrame) -> DataFrame:
    """``docs`` with ``__parts`` (the text between entities) and ``__hits`` (lead, kind, gender, shown, entity)."""
    docs = docs.where(F.col("text").rlike(ENTITY))
    docs = docs.withColumn("__parts", F.split("text", ENTITY, -1)).withColumn("__shown", F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0)))

    def hit(whole: Column) -> Column:
        lead = F.regexp_extract(whole, f"^(?:{SECRET_NAME}|{TITLE})", 0)
        shown = F.substr(whole, F.length(lead) + 1)
        digits = F.regexp_replace(shown, r"\D", "")
        kind = F.when(lead.rlike("[=:]"), "secret").when(lead != "", "name").otherwise(_kind(shown))
        female = lead.rlike(FEMALE_TITLE) | (lead.rlike(OPEN_TITLE) & shown.rlike(r"^\p{L}+a "))
        gender = F.when(kind == "name", F.when(female, "f").otherwise("m")).otherwise("")
        entity = F.when(kind == "phone", F.right(digits, F.lit(10))).when(kind == "card", digits).when(kind == "email", F.lower(shown)).otherwise(shown)
        return F.struct(lead.alias("lead"), kind.alias("kind"), gender.alias("gender"), shown.alias("shown"), entity.alias("entity"))

    return docs.withColumn("__hits", F.transform("__shown", hit)).drop("__shown")


def _with_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """A surrogate for each entity and draw: the same kinds of characters, and the same length in the first draws."""
    # One byte of the keyed hash for each character.
    byte = lambda i: f"cast(conv(substr(bytes, 1 + 2 * pmod({i}, 60), 2), 16, 10) AS INT)"
    one_of = lambda signs, i="i": f"substr('{signs}', 1 + pmod({byte(i)}, {len(signs)}), 1)"
    more = f"greatest(0, draw - {SAME_LENGTH_DRAWS - 1})"
    form = f"""CASE kind
        WHEN 'email' THEN concat(regexp_extract(entity, '^[^@]+', 0), repeat('a', {more}))
        WHEN 'name' THEN concat(entity, left(repeat('na', {more}), {more}))
        ELSE concat(entity, repeat('0', {more})) END"""
    # Letters stay in their case, and in their script if it is listed; in names, vowels
    # stay vowels.  Signs stay, unless a secret has nothing else.
    spelled = f"""array_join(transform(filter(split(form, ''), c -> c <> ''), (c, i) -> CASE
        WHEN c RLIKE '[0-9]' THEN {one_of("0123456789")}
        WHEN hexadecimal AND c RLIKE '[a-f]' THEN {one_of("abcdef")}
        WHEN kind = 'name' AND c RLIKE '[aeiou]' THEN {one_of("aeiou")}
        WHEN kind = 'name' AND c RLIKE '[a-z]' THEN {one_of("bcdfghjklmnprstvwz")}
        WHEN c RLIKE '[a-z]' THEN {one_of("abcdefghijklmnopqrstuvwxyz")}
        WHEN c RLIKE '[A-Z]' THEN {one_of("ABCDEFGHIJKLMNOPQRSTUVWXYZ")}
        WHEN c RLIKE '[а-я]' THEN {one_of("абвгдежзиклмнопрстуфхцчшэюя")}
        WHEN c RLIKE '[А-Я]' THEN {one_of("АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ")}
        WHEN c RLIKE '[α-ω]' THEN {one_of("αβγδεζηθικλμνξοπρστυφχψω")}
        WHEN c RLIKE '[Α-Ω]' THEN {one_of("ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ")}
        WHEN signs THEN {one_of("!#$%&*+-?@^_~")}
        WHEN c RLIKE '[ -~]' THEN c
        WHEN c <> lower(c) THEN {one_of("ABCDEFGHIJKLMNOPQRSTUVWXYZ")}
        ELSE {one_of("abcdefghijklmnopqrstuvwxyz")} END), '')"""
    # A card's last digit makes valid the sum in which every second digit counts double.
    payload = "concat(left(entity, 1), substr(spelled, 2, length(spelled) - 2))"
    doubled = "cast(substr(payload, length(payload) - i, 1) AS INT) * (2 - i % 2)"
    digits = f"transform(sequence(0, length(payload) - 1), i -> {doubled})"
    check = f"pmod(-aggregate({digits}, 0L, (s, d) -> s + d div 10 + d % 10), 10)"
    given = lambda names: f"element_at(array{names}, 1 + pmod({byte(59)}, {len(names)}))"
    surrogate = f"""CASE kind
        WHEN 'email' THEN concat(spelled, '@m', {byte(58)}, '.example.', regexp_extract(entity, '[^.]+$', 0))
        WHEN 'access_key' THEN concat(left(entity, 4), substr(spelled, 5))
        WHEN 'ip' THEN array_join(transform(sequence(1, 4), i -> 1 + pmod({byte("i")}, 254)), '.') || if({more} > 0, concat(':', substr(spelled, length(entity) + 1)), '')
        WHEN 'card' THEN concat(payload, {check})
        WHEN 'phone' THEN if(draw = 0, concat('2', substr(spelled, 2)), spelled)
        WHEN 'name' THEN CASE WHEN entity LIKE '% %'
            THEN concat(if(gender = 'f', {given(FEMALE_NAMES)}, {given(MALE_NAMES)}), substr(spelled, instr(entity, ' '))) ELSE spelled END
        ELSE spelled END"""
    return (
        entities.withColumn("bytes", F.sha2(F.concat_ws("|", F.lit(key), "kind", "gender", "entity", F.col("draw").cast("string")), 512))
        .withColumn("hexadecimal", F.col("entity").rlike("^[0-9a-f]+$"))
        .withColumn("signs", (F.col("kind") == "secret") & ~F.col("entity").rlike(r"[^ -/:-@\[-`{-~]"))
        .withColumn("form", F.expr(form))
        .withColumn("spelled", F.expr(spelled))
        .withColumn("payload", F.expr(payload))
        .withColumn("surrogate", F.expr(surrogate))
        .select("kind", "gender", "entity", "draw", "surrogate")
    )


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """(kind, gender, entity, surrogate): no two entities share one, and none is itself an entity.

    Every entity gets one: where a format has too few, surrogates grow longer.
    """
    entities = entities.select("kind", "gender", "entity").distinct().withColumn("draw", F.lit(0))
    while True:
        drawn = staged(_with_surrogates(entities, key), "surrogates")
        first = F.min(F.struct("entity", "gender"))
        shared = drawn.groupBy("kind", "surrogate").agg(first.alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
        real = drawn.select("kind", F.col("entity").alias("surrogate")).distinct().withColumn("real", F.lit(True))
        clash = drawn.join(shared, ["kind", "surrogate"], "left").join(real, ["kind", "surrogate"], "left")
        again = F.col("real").isNotNull() | (F.col("first").isNotNull() & (F.col("first") != F.struct("entity", "gender")))
        clash = clash.withColumn("again", F.coalesce(again, F.lit(False)))
        if clash.where("again").isEmpty():
            return drawn.drop("draw")
        entities = clash.select("kind", "gender", "entity", (F.col("draw") + F.col("again").cast("int")).alias("draw"))


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` (text and any other columns) with entities replaced, and ``n_replaced``.

    The same ``key`` gives the same surrogates.  Finds e-mail addresses,
    secrets named as such, access keys, IP addresses, card and phone numbers,
    and names after a title, whose surrogates match the title's gender.  A person
    with given name and surname keeps one surrogate throughout a document, also
    where the name stands without a title or the surname alone.  Numbers that differ only in their layout are one entity.  Secrets that are
    masked already (``********``) stay.

    Null and empty texts stay as they are; repeated rows are changed alike; an
    empty table gives an empty result.
    """
    own = [c for c in docs.columns if c != "n_replaced"]
    docs = docs.select(*own).withColumn("text", F.col("text").cast("string"))
    clean = docs.where(~F.coalesce(F.col("text").rlike(ENTITY), F.lit(False))).withColumn("n_replaced", F.lit(0))
    hits = staged(
        _found(docs.select("text")).select(F.xxhash64("text").alias("print"), F.explode_outer("__hits").alias("hit")).select("print", "hit.*").drop("lead", "shown").distinct(),
        "entities",
    )
    table = surrogate_table(hits, key)
    known = hits.join(table, ["kind", "gender", "entity"]).groupBy(F.col("print").alias("__print"))
    known = known.agg(F.map_from_entries(F.collect_list(F.struct(F.concat_ws("|", "kind", "gender", "entity"), "surrogate"))).alias("__known"))
    surrogate = "__known[concat_ws('|', h.kind, h.gender, h.entity)]"
    last = lambda name: f"regexp_extract({name}, '[^ ]+$', 0)"
    people = F.expr(
        f"""transform(filter(__hits, h -> h.kind = 'name' AND contains(h.entity, ' ')),
            h -> named_struct('name', h.entity, 'last', {last("h.entity")}, 'new', {surrogate}, 'new_last', {last(surrogate)}))"""
    )
    # Digits of a number take the places of the entity's digits in its own layout.
    laid_out = F.expr(
        f"""transform(__hits, h -> concat(h.lead, CASE WHEN h.kind IN ('phone', 'card') THEN array_join(transform(sequence(1, length(h.shown)), j ->
            CASE WHEN substr(h.shown, j, 1) RLIKE '[0-9]' AND length(regexp_replace(substr(h.shown, j), '[^0-9]', '')) <= length(h.entity)
            THEN substr({surrogate}, 1 + length(h.entity) - length(regexp_replace(substr(h.shown, j), '[^0-9]', '')), 1)
            ELSE substr(h.shown, j, 1) END), '') || substr({surrogate}, 1 + length(h.entity))
            WHEN h.kind = 'name' THEN coalesce(get(filter(__people, p -> p.last = h.entity), 0).new_last, {surrogate})
            ELSE {surrogate} END))"""
    )
    whole = lambda name: f"concat('(?<!\\\\p{{L}})', {name}, '(?!\\\\p{{L}})')"
    # Mentions of the same people without a title.
    between = F.expr(
        f"""transform(__parts, part -> aggregate(__people, part, (t, p) ->
            regexp_replace(regexp_replace(t, {whole("p.name")}, p.new), {whole("p.last")}, p.new_last)))"""
    )
    changed = (
        _found(docs)
        .join(known, F.xxhash64("text") == F.col("__print"))
        .withColumn("__people", people)
        .withColumn("__new", laid_out)
        .withColumn("n_replaced", F.size("__hits"))
        .withColumn("text", F.array_join(F.zip_with(between, "__new", lambda part, new: F.concat(part, F.coalesce(new, F.lit("")))), ""))
    )
    return clean.unionByName(changed.select(*own, "n_replaced"))
