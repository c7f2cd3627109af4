"""Replacing personal data in texts with keyed surrogates of the same kind and format.

Each entity (address, number, secret, name) gets a surrogate that depends on a secret key, so
all mentions of one entity agree across documents while nothing leads back without the key.
Numbers keep their length, separators and prefix, secrets their alphabet, given names their
gender and script. A dictionary of all entities checks that no two entities share a surrogate
and that no surrogate is itself an entity of the texts. Everything is built from SQL functions.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.llm.tables import cut, free_name, read, small

# Given names by gender and script; a name is replaced by another one of its own list.
GIVEN_NAMES = {
    "female latin": "Aisha Alice Amina Ana Anita Anna Barbara Carmen Catherine Charlotte Chiara Claire Deepa Elizabeth Emily Emma "
                    "Fatima Giulia Hannah Ingrid Jennifer Jessica Julia Karen Laura Leila Linda Lisa Lucía Margaret Maria Mary Mei "
                    "Nancy Olivia Patricia Priya Rachel Ruth Sarah Sofia Sophie Sunita Susan Ursula Yuki Yvonne Zainab",
    "male latin": "Ahmed Alexander Amit Andrew Antonio Arjun Carlos Charles Christopher Daniel David Edward Francisco George "
                  "Giovanni Günter Hans Hassan Henry Hiroshi Ibrahim Jacques James Jean John José Joseph Juan Jürgen Karl Kenji "
                  "Klaus Luc Luis Marco Mark Matthew Michael Mohammed Omar Paul Peter Pierre Rahul Raj Richard Robert Sanjay "
                  "Stefan Steven Thomas Vikram Wei William",
    "female cyrillic": "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    "male cyrillic": "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей Юрий",
}
TITLES = "Mr Mrs Ms Miss Dr Herr Frau Monsieur Madame Señor Señora"
SYLLABLES = {
    "latin": "bar ben bor cal car den dor fal fen gar gil har hol jen kal kem lan lin lor mar mel mor nel nor pel per "
             "ral ren ros sal sel tam",
    "cyrillic": "бар бен бор вал вер гор дан дол жар зим кал кор лан лер мал мир нев нор пал пет рад рог сав сел сим "
                "сол тар тим фед хар чер шам",
}

_GIVEN = "|".join(n for names in GIVEN_NAMES.values() for n in names.split())
# A capitalised word, which may go on after an apostrophe, a hyphen or a capital: McDonald, O'Neil, Smith-Jones.
_NAME = r"\p{Lu}(?:\p{L}|['’-](?=\p{Lu})){1,30}+(?<=\p{Ll})(?!\p{N})"
# What may stand between a given name and a surname: an initial or a particle.
_BETWEEN = r"(?:(?:\p{Lu}\.|van|von|de|da|di|bin|al)\s)?"
# What counts as personal data, tried in this order at each place of the text.
ENTITIES = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+@[\p{L}\p{N}-]{1,63}(?:\.[\p{L}\p{N}-]{1,63})*\.\p{L}{2,24}",
    "secret": r"(?<![A-Za-z0-9_])(?:[0-9a-fA-F]{32,128}|(?:AKIA|ghp_|sk-)[A-Za-z0-9]{16,100})(?![A-Za-z0-9_])",
    "ip": r"(?<![\p{L}\p{N}.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?[\p{L}\p{N}])",
    "iban": r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?=(?:[A-Z ]{0,6}\d){8})(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    "card": r"(?<![\p{L}\p{N}.])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\p{L}\p{N}])",
    "phone": r"(?<![\p{L}\p{N}])(?:\+\d{1,3}[ .-]?)?\(\d{2,5}\)[ .-]?\d{3}[ .-]?\d{3,5}(?![\p{L}\p{N}])"
             r"|(?<![\p{L}\p{N}])\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?![\p{L}\p{N}])"
             r"|(?<![\p{L}\p{N}.-])\d{3}[.-]\d{3}[.-]\d{4}(?![\p{L}\p{N}-])"
             r"|(?<![\p{L}\p{N}.-])0\d{2,4}[ -]\d{3,4}[ -]\d{3,4}(?![\p{L}\p{N}-])",
    "ssn": r"(?<![\p{L}\p{N}-])\d{3}-\d{2}-\d{4}(?![\p{L}\p{N}-])",
    "given": rf"(?<!\p{{L}})(?:{_GIVEN})(?=(?:-(?:{_GIVEN}))?\s{_BETWEEN}{_NAME})",
    "surname": rf"(?<=\s)(?<=(?:{_GIVEN}|(?:{'|'.join(TITLES.split())})\.?)\s{_BETWEEN}){_NAME}",
}


def _any_of(*kinds: str) -> str:
    return f"(?:{'|'.join(ENTITIES[k] for k in kinds)})"


# No entity starts inside a word, and the first character tells which kinds are worth trying.
ANY_ENTITY = (rf"(?<![\p{{L}}\p{{N}}])(?=\S)(?:{_any_of('email')}|(?=[0-9a-fA-Fgs]){_any_of('secret')}"
              rf"|(?=[\d(+]){_any_of('ip', 'card', 'phone', 'ssn')}|(?=\p{{Lu}}){_any_of('iban', 'given', 'surname')})")
_NUMBERS = ("iban", "card", "phone", "ssn")
# After this many clashes a number's surrogate may grow by one digit a try, so that room never runs out.
_SAME_LENGTH_TRIES = 6


def _kind(hit: Column) -> Column:
    """Which entity a match is: the first kind whose pattern fits it alone."""
    kind = F.when(hit.rlike("@"), "email")
    for name in ("secret", "ip", *_NUMBERS):
        kind = kind.when(hit.rlike(f"^(?:{ENTITIES[name]})$"), name)
    return kind.when(hit.rlike(f"^(?:{_GIVEN})$"), "given").otherwise("surname")


def _identity(kind: Column, hit: Column) -> Column:
    """What the mentions of one entity have in common: digits without separators, letters without case."""
    return F.when(kind.isin(*_NUMBERS), F.regexp_replace(hit, r"[ ().\-]", "")).when(
        kind.isin("email", "secret"), F.lower(hit)).otherwise(hit)


def _syllables(digest: Column, start: int, count: int, script: str = "latin") -> Column:
    known = F.array(*[F.lit(s) for s in SYLLABLES[script].split()])
    pick = [F.element_at(known, (F.conv(F.substring(digest, start + 2 * k, 2), 16, 10).cast("int") % 32) + 1)
            for k in range(count)]
    return F.concat(*pick)


def _surrogate(kind: Column, entity: Column, attempt: int, key: str) -> Column:
    """A keyed candidate for an entity, in the form of its identity."""
    digest = F.sha2(F.concat(F.lit(f"{key}|{attempt}|"), kind, F.lit("|"), entity), 512)
    digits = F.translate(digest, "abcdef", "135790")
    # A country code, the zero before an area code, and the letters of a bank stay as they are.
    prefix = F.when(kind == "phone", F.regexp_extract(entity, r"^(\+\d|0|)", 1)).otherwise(
        F.regexp_extract(entity, r"^([A-Z]{2}(?:\d\d[A-Z]{4})?|)", 1))
    grown = max(0, attempt - _SAME_LENGTH_TRIES)
    number = F.concat(prefix, digits.substr(F.lit(1), F.length(entity) - F.length(prefix) + F.lit(grown)))
    octets = [(F.conv(F.substring(digest, 1 + 2 * k, 2), 16, 10).cast("int") % (223 if k == 0 else 256)
               + (1 if k == 0 else 0)).cast("string") for k in range(4)]
    email = F.concat(_syllables(digest, 1, 3), F.lit("."), F.substring(digits, 20, 2 + attempt), F.lit("@"),
                     _syllables(F.sha2(F.concat(F.lit(key), F.substring_index(entity, "@", -1)), 256), 1, 2),
                     F.lit(".example."), F.substring_index(entity, ".", -1))
    mark = F.regexp_extract(entity, "^(akia|ghp_|sk-|)", 1)
    secret = F.concat(mark, digest.substr(F.lit(1), F.length(entity) - F.length(mark)))
    size = 3 + attempt // 3
    surname = F.initcap(F.when(entity.rlike(r"\p{IsCyrillic}"), _syllables(digest, 1, size, "cyrillic"))
                        .otherwise(_syllables(digest, 1, size)))
    return (F.when(kind == "email", email).when(kind == "secret", secret).when(kind == "ip", F.concat_ws(".", *octets))
            .when(kind == "surname", surname).otherwise(number))


def _given_names(entity: Column, key: str) -> Column:
    """Each given name's successor in a keyed order of its own list, so distinct names stay distinct."""
    swaps = []
    for names in GIVEN_NAMES.values():
        order = sorted(names.split(), key=lambda n: hashlib.sha256(f"{key}|{n}".encode()).hexdigest())
        swaps += [(a, b) for a, b in zip(order, order[1:] + order[:1])]
    return F.create_map(*[F.lit(x) for pair in swaps for x in pair])[entity]


def surrogate_dictionary(entities: DataFrame, key: str) -> DataFrame:
    """``(kind, entity, surrogate)`` for distinct entities, no surrogate used twice or equal to an entity.

    Candidates that clash are drawn again; in each round the least entity of a clash keeps it.
    """
    left = entities.where("kind <> 'given'")
    done = cut(entities.where("kind = 'given'").withColumn("surrogate", _given_names(F.col("entity"), key)))
    attempt, taken = 0, entities.select("kind", F.col("entity").alias("surrogate"))
    while True:
        drawn = left.withColumn("surrogate", _surrogate(F.col("kind"), F.col("entity"), attempt, key))
        free = drawn.join(taken, ["kind", "surrogate"], "left_anti")
        won = cut(free.groupBy("kind", "surrogate").agg(F.min("entity").alias("entity"))
                  .select("kind", "entity", "surrogate"))
        left = cut(left.join(won, ["kind", "entity"], "left_anti").select("kind", "entity"))
        done, taken = done.unionByName(won), taken.unionByName(won.select("kind", "surrogate"))
        if left.isEmpty():
            return done
        attempt += 1


def _in_format(hit: Column, kind: Column, surrogate: Column) -> Column:
    """The surrogate written as the mention was: separators of numbers and capitals of secrets kept."""
    laid = F.aggregate(
        F.split(hit, ""), F.struct(F.lit(1).alias("at"), F.lit("").alias("out")),
        lambda s, c: F.when(c.rlike(r"^[ ().\-]$"), F.struct(s["at"].alias("at"), F.concat(s["out"], c).alias("out")))
        .otherwise(F.struct((s["at"] + F.length(c)).alias("at"),
                            F.concat(s["out"], surrogate.substr(s["at"], F.length(c))).alias("out"))),
        lambda s: F.concat(s["out"], surrogate.substr(s["at"], F.length(surrogate))))
    return (F.when(kind.isin(*_NUMBERS), laid)
            .when((kind == "secret") & (F.upper(hit) == hit), F.upper(surrogate)).otherwise(surrogate))


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text", count_col: str | None = None) -> DataFrame:
    """The rows with every entity of ``text_col`` replaced; all other columns, rows and texts stay.

    ``count_col`` adds the number of replaced mentions. Null and empty texts have none. Rows
    may repeat; equal texts are rewritten alike.
    """
    count = count_col or free_name(docs, "replaced")
    row, parts, hits, changed, pattern = (free_name(docs, x) for x in ("row_key", "parts", "hits", "changed", "pattern"))
    has_any = F.coalesce(F.col(text_col).rlike(ANY_ENTITY), F.lit(False))
    # A person named in full once is replaced wherever the text mentions either name again.
    names = F.array_distinct(F.filter(hits, lambda h: h.rlike(rf"^{_NAME}$")))
    again = F.concat(F.lit(rf"{ANY_ENTITY}|(?<![\p{{L}}\p{{N}}])(?:"), F.array_join(names, "|"), F.lit(r")(?![\p{L}\p{N}])"))
    found = cut(docs.where(has_any)
                .withColumn(hits, F.regexp_extract_all(text_col, F.lit(ANY_ENTITY), F.lit(0)))
                .withColumn(pattern, F.when(F.size(names) > 0, again))
                .withColumn(hits, F.when(F.col(pattern).isNull(), F.col(hits))
                            .otherwise(F.regexp_extract_all(text_col, F.col(pattern), F.lit(0))))
                .withColumn(parts, F.when(F.col(pattern).isNull(), F.split(text_col, ANY_ENTITY, -1))
                            .otherwise(F.split(text_col, F.col(pattern), -1)))
                .drop(pattern)
                .withColumn(row, F.monotonically_increasing_id()))
    mentions = (found.select(F.col(row).alias("row"), F.posexplode(hits).alias("pos", "hit"))
                .withColumn("kind", _kind(F.col("hit")))
                .withColumn("entity", _identity(F.col("kind"), F.col("hit"))))
    mentions = cut(mentions)
    words = surrogate_dictionary(mentions.select("kind", "entity").distinct(), key)
    placed = (mentions.join(small(words), ["kind", "entity"])
              .withColumn("new", _in_format(F.col("hit"), F.col("kind"), F.col("surrogate")))
              .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("pos", "new"))).alias(changed)))
    joined = found.join(placed.withColumnRenamed("row", row), row)
    # The texts between the matches, each but the first preceded by a surrogate.
    text = F.concat(F.element_at(parts, 1), F.array_join(F.zip_with(
        F.col(changed)["new"], F.slice(parts, F.lit(2), F.size(parts)), lambda a, b: F.concat(a, b)), ""))
    rewritten = joined.withColumn(count, F.size(hits)).withColumn(text_col, text)
    clean = docs.where(~has_any).withColumn(count, F.lit(0))
    out = clean.unionByName(rewritten.select(clean.columns))
    return out if count_col else out.drop(count)


def documents_without_personal_data(spark, data_dir: str, key: str = "surrogates") -> DataFrame:
    """Every document's text with personal data replaced, and how many mentions were."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, key, count_col="n_replaced")


def replace_in_documents(spark, docs: DataFrame, data_dir: str, key: str = "surrogates") -> DataFrame:
    """The documents with personal data replaced and ``n_chars`` brought up to date."""
    out = replace_personal_data(docs, key)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
