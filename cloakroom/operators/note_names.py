"""Detect and replace third-party names in free-text notes.

Known names are joined to word n-grams from the notes, so there is no limit on the number of names.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    arrays_overlap,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    create_map,
    element_at,
    explode,
    flatten,
    forall,
    inline,
    left,
    levenshtein,
    lit,
    max_by,
    posexplode,
    regexp_extract_all,
    replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from cloakroom.functions.text import matches, tokenize_name, romanize, delete_char_at
from cloakroom.operators.anonymization import Anonymizer
from cloakroom.operators.skew import (
    prevent_broadcast,
    skew_join,
    with_column_evaluated_once,
)
from cloakroom.sources.scratch import ScratchDir

# Romanized English and Turkish honorifics. A capitalized word that follows one is treated as a name.
_TITLES = ("mr", "mrs", "ms", "mx", "miss", "dr", "prof", "bayan", "sayin")

_WORD_PATTERN = r"[\p{L}\p{M}]++"
_SPACE_PATTERN = r"[\h\v]{1,3}"
_NAME_SEPARATOR_PATTERN = f"[-'’]|{_SPACE_PATTERN}"
_PHRASE_KEY_COLUMNS = ("phrase", "capitals", "form")


def replace_other_names(
    records: DataFrame, reviewed: DataFrame, anonymizer: Anonymizer
) -> DataFrame:
    """Replace the names in each note with fakes, except for the name of the note's own customer.

    Known names can be any length and come from all records and from cells that staff labelled as names. Matching
    ignores case, accents, script and spacing. It also handles surname-first order, an embedded nickname, a single
    typo, and a surname after an initial or title. All spellings of a name map to the same fake. Non-customers
    are detected by a title, or by a known given name or surname.
    """
    scratch = ScratchDir(records.sparkSession, "note-names")
    max_lengths = array(F.max(F.length("letters")), F.max(size(split("person", " "))))
    known_names, (max_letters, max_words) = scratch.keep_measured(
        _known_names(records, reviewed), max_lengths
    )
    notes = records.filter(col("note").isNotNull()).select("record_id", "name_", "note")
    tokenized = _with_words(notes)
    candidates = _short_candidate_spans(tokenized)
    if (max_words or 0) > 3:
        candidates = candidates.unionByName(
            scratch.keep(_long_candidate_spans(tokenized, known_names))
        )
    phrases = scratch.keep(
        candidates.groupBy(*_PHRASE_KEY_COLUMNS).agg(F.count("*").alias("mentions"))
    )
    people = scratch.keep(_resolve_people(phrases, known_names, max_letters or 0))
    mentions = _nullify_own_customer(
        skew_join(candidates, people, _PHRASE_KEY_COLUMNS), known_names
    )

    # When mentions start at the same word, the longest sorts first and takes precedence.
    span = struct(
        "start", (-col("length")).alias("order"), "length", col("person").alias("fake")
    )
    anonymized = anonymizer.anonymize(mentions, {"person": "name"})
    spans = anonymized.groupBy("record_id").agg(
        sort_array(collect_list(span)).alias("spans")
    )
    return _replace_spans(notes.join(spans, "record_id", "left"))


def _remove_spaces(phrase: Column | str) -> Column:
    return replace(phrase, lit(" "))


def _surname(phrase: str) -> Column:
    return substring_index(phrase, " ", -1)


def _known_names(records: DataFrame, reviewed: DataFrame) -> DataFrame:
    """Build a lookup from a name's ``letters`` to its ``spelling``, canonical ``person`` and frequency (``seen``).

    A spelling within two edits of the most frequent one for the same customer id resolves to that spelling.
    """
    labelled = reviewed.filter(col("value_kind") == "name").select(
        col("cell_text").alias("name_")
    )
    raw_names = (
        records.select("id", "name_")
        .unionByName(labelled, allowMissingColumns=True)
        .groupBy("id", "name_")
        .count()
    )
    tokenized = with_column_evaluated_once(
        raw_names, "words", tokenize_name(col("name_"))
    ).filter(F.length(array_join("words", "")) > 1)
    spellings = tokenized.groupBy("id", array_join("words", " ").alias("spelling")).agg(
        F.sum("count").alias("seen")
    )
    canonical = spellings.groupBy("id").agg(
        max_by("spelling", struct("seen", "spelling")).alias("usual")
    )
    person = when(levenshtein("spelling", "usual", 2) >= 0, col("usual")).otherwise(
        col("spelling")
    )
    candidates = skew_join(spellings, canonical, "id", "left").withColumn(
        "person", person
    )
    best_match = max_by(
        "person", struct(col("id").isNotNull(), "seen", "person")
    ).alias("person")
    by_letters = candidates.groupBy(_remove_spaces("spelling").alias("letters"))
    return by_letters.agg(
        best_match, F.min("spelling").alias("spelling"), F.sum("seen").alias("seen")
    )


def _with_words(notes: DataFrame) -> DataFrame:
    """Tokenize ``note`` into ``words``: structs of romanized ``text``, original text (``typed``) and ``gap_before``."""
    tokenized = with_column_evaluated_once(
        notes, "words", regexp_extract_all("note", lit(_WORD_PATTERN), 0)
    )
    word_structs = arrays_zip(
        split(romanize(array_join("words", " ")), " ").alias("text"),
        col("words").alias("typed"),
        F.slice(split("note", _WORD_PATTERN), 1, size("words")).alias("gap_before"),
    )
    return with_column_evaluated_once(tokenized, "words", word_structs).drop("note")


def _count_capitalized(*words: Column) -> Column:
    return sum(word["typed"].rlike(r"\A\p{Lu}").cast("int") for word in words)


def _gap_matches(word: Column, pattern: str = _NAME_SEPARATOR_PATTERN) -> Column:
    return matches(word["gap_before"], pattern)


def _run(
    start: Column,
    length: Column | int,
    phrase: Column,
    capitals: Column,
    form: str = "name",
) -> Column:
    fields = {
        "start": start,
        "length": length,
        "phrase": phrase,
        "capitals": capitals,
        "form": form,
    }
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def _short_candidate_spans(tokenized: DataFrame) -> DataFrame:
    """Return candidate name spans of one to three words, with their ``start``, ``length`` and romanized ``phrase``.

    ``capitals`` counts how many of the first and last words are capitalized. Within a single word, a lowercase to
    uppercase transition indicates a missing space and counts as two. ``form`` is 'name', 'initial' or 'titled'.
    """
    shifted = (F.slice("words", i, size("words")).alias(f"word_{i}") for i in (1, 2, 3))
    windows = tokenized.select(
        "record_id", "name_", posexplode(arrays_zip(*shifted)).alias("at", "window")
    )
    start, (first, second, third) = col("at"), (
        col(f"window.word_{i}") for i in (1, 2, 3)
    )

    def join_words(*words: Column) -> Column:
        return concat_ws(" ", *(word["text"] for word in words))

    bigram = when(_gap_matches(second), join_words(first, second)).when(
        _gap_matches(second, f",{_SPACE_PATTERN}"), join_words(second, first)
    )
    has_nickname = _gap_matches(second, f'{_SPACE_PATTERN}"') & _gap_matches(
        third, f'"{_SPACE_PATTERN}'
    )
    has_middle_initial = (
        _gap_matches(second)
        & matches(second["typed"], r"\p{Lu}")
        & _gap_matches(third, rf"\.{_SPACE_PATTERN}")
    )
    trigram = when(
        _gap_matches(second) & _gap_matches(third), join_words(first, second, third)
    )
    is_surname = _gap_matches(second, rf"\.|\.?{_SPACE_PATTERN}") & (
        _count_capitalized(second) == 1
    )
    is_initial = matches(first["typed"], r"\p{Lu}\p{M}*")
    spans = array(
        _run(
            start,
            1,
            first["text"],
            when(first["typed"].rlike(r"\p{Ll}\p{M}*\p{Lu}"), 2).otherwise(
                _count_capitalized(first)
            ),
        ),
        _run(start, 2, bigram, _count_capitalized(first, second)),
        _run(
            start,
            3,
            trigram.when(has_nickname | has_middle_initial, join_words(first, third)),
            _count_capitalized(first, third),
        ),
        _run(
            start,
            2,
            when(is_initial & is_surname, join_words(first, second)),
            2,
            "initial",
        ),
        _run(
            start + 1,
            1,
            when(first["text"].isin(*_TITLES) & is_surname, second["text"]),
            1,
            "titled",
        ),
    )
    return windows.select("record_id", "name_", inline(spans)).filter(
        col("phrase") != ""
    )


def _long_candidate_spans(tokenized: DataFrame, known_names: DataFrame) -> DataFrame:
    """Like `_short_candidate_spans` for longer names, but only where a known name's first or last bigram occurs."""
    words = split("person", " ")
    length = size(split("person", " "))
    long_names = known_names.filter(length > 3).select(
        "*", explode(array(lit(0), length - 2)).alias("offset")
    )
    anchor = array_join(F.slice(words, col("offset") + 1, 2), " ")
    anchors = long_names.select(
        anchor.alias("pair"), "offset", length.alias("length")
    ).distinct()
    bigrams = zip_with(
        "words.text",
        F.slice("words.text", 2, size("words")),
        lambda a, b: concat(a, lit(" "), b),
    )
    matched = skew_join(
        tokenized.select("record_id", posexplode(bigrams).alias("at", "pair")),
        anchors,
        "pair",
    )
    positions = matched.select(
        "record_id", (col("at") - col("offset")).alias("at"), "length"
    ).filter(col("at") >= 0)
    positions = positions.groupBy("record_id").agg(
        collect_set(struct("at", "length")).alias("places")
    )

    def build_span(position: Column) -> Column:
        tokens = F.slice("words", position["at"] + 1, position["length"])
        has_valid_separators = forall(
            F.slice(tokens, 2, position["length"]), lambda word: _gap_matches(word)
        )
        phrase = when(has_valid_separators, array_join(tokens["text"], " "))
        return _run(
            position["at"],
            size(tokens),
            phrase,
            _count_capitalized(tokens[0], element_at(tokens, -1)),
        )

    spans = tokenized.join(positions, "record_id").select(
        "record_id", "name_", inline(transform("places", build_span))
    )
    return spans.dropna(subset="phrase")


def _with_deletion_variants(df: DataFrame) -> DataFrame:
    """Emit one row for ``letters`` and one for each single-character deletion, hashed as ``variant``.

    Two strings share a variant if they differ by one insertion, substitution or adjacent transposition.
    """
    letters = col("letters")
    positions = df.withColumn("place", explode(sequence(lit(0), F.length(letters))))
    return positions.select(
        *df.columns, xxhash64(delete_char_at(letters, col("place"))).alias("variant")
    )


def _find_unknown_names(phrases: DataFrame, known_names: DataFrame) -> DataFrame:
    """Find capitalized bigrams where one word is a known given name or surname and the other has a known suffix."""

    def explode_features(name_col: str) -> Column:
        parts = [substring_index(name_col, " ", index) for index in (1, -1)]
        return posexplode(
            array(*parts, *(right(part, lit(2)) for part in parts))
        ).alias("clue_no", "clue")

    features = phrases.filter(
        (col("capitals") == 2) & matches(col("phrase"), r"\S+ \S+")
    ).select("*", explode_features("phrase"))
    matched = skew_join(
        features,
        known_names.select(explode_features("person")).distinct(),
        ["clue_no", "clue"],
        "left_semi",
    )
    likely_names = (
        matched.groupBy(*_PHRASE_KEY_COLUMNS).count().filter(col("count") >= 3)
    )
    return likely_names.withColumns({"person": col("phrase"), "seen": lit(0)})


def _is_rare() -> Column:
    """Check that a phrase is not much more frequent in notes than the name is in records, to rule out common words."""
    return col("mentions") <= col("seen") + 3


def _find_misspelled_names(phrases: DataFrame, known_names: DataFrame) -> DataFrame:
    """Find phrases within one typo of a known name that have additional evidence of a match.

    Either the first and last words are capitalized, or one word of the name matches exactly. A single word must
    be capitalized, rare and at least five letters long, so that at least 80% of its letters match.
    """
    words = split("phrase", " ")
    name_words = split("person", " ")
    uncapitalized = phrases.filter(
        (col("capitals") == 0) & (size(words) > 1)
    ).withColumn("word", explode(words))
    uncapitalized = skew_join(
        uncapitalized,
        known_names.select(explode(name_words).alias("word")).distinct(),
        "word",
        "left_semi",
    ).drop("word")
    most_frequent = F.max(struct("seen", "person")).alias("likeliest")
    by_variant = (
        _with_deletion_variants(known_names)
        .groupBy("variant")
        .agg(most_frequent)
        .select("variant", "likeliest.*")
    )
    candidates = phrases.filter(col("capitals") > 0).union(uncapitalized)
    fuzzy_matches = skew_join(
        _with_deletion_variants(candidates), prevent_broadcast(by_variant), "variant"
    )
    is_single_word = size(words) == 1
    shares_word = (
        ~is_single_word
        & arrays_overlap(words, name_words)
        & (size(words) <= size(name_words))
    )
    return fuzzy_matches.filter(
        (col("capitals") == 2)
        | shares_word
        | (is_single_word & _is_rare() & (F.length("phrase") >= 5))
    )


def _resolve_people(
    phrases: DataFrame, known_names: DataFrame, max_letters: int
) -> DataFrame:
    """Resolve each distinct phrase to a ``person`` and flag ``exact`` matches. Unmatched phrases are dropped."""
    names = phrases.filter(col("form") == "name").withColumn(
        "letters", _remove_spaces("phrase")
    )
    reversed_names = names.withColumn(
        "letters", array_join(reverse(split("phrase", " ")), "")
    )
    is_plausible = col("phrase").contains(" ") | (col("capitals") > 0) | _is_rare()
    initial_form = concat_ws(" ", left("spelling", lit(1)), _surname("spelling"))
    short_forms = create_map(
        lit("initial"), initial_form, lit("titled"), _surname("spelling")
    )
    abbreviated = known_names.select(
        "person", "seen", explode(short_forms).alias("form", "phrase")
    )

    heuristic_matches = (
        phrases.filter(col("form") == "titled").withColumns(
            {"person": col("phrase"), "seen": lit(0)}
        ),
        skew_join(abbreviated, phrases, ["form", "phrase"]),
        _find_unknown_names(names, known_names),
        _find_misspelled_names(
            names.filter(F.length("letters") <= max_letters + 1), known_names
        ),
    )
    exact_matches = (
        df.join(known_names, "letters").filter(is_plausible)
        for df in (reversed_names, names)
    )
    candidates = (
        df.select(*_PHRASE_KEY_COLUMNS, "person", "seen", lit(priority).alias("trust"))
        for priority, df in enumerate((*heuristic_matches, *exact_matches))
    )
    best_match = max_by("person", struct("trust", "seen", "person")).alias("person")
    is_exact = F.max("trust") >= len(heuristic_matches)
    return (
        reduce(DataFrame.union, candidates)
        .groupBy(*_PHRASE_KEY_COLUMNS)
        .agg(best_match, is_exact.alias("exact"))
    )


def _nullify_own_customer(mentions: DataFrame, known_names: DataFrame) -> DataFrame:
    """Set ``person`` to null for mentions of the note's own customer. Exact matches of other customers are kept."""
    own_letters = col("own")
    own_words = col("own_words")
    mentions = with_column_evaluated_once(
        mentions, "own_words", tokenize_name(col("name_"))
    )
    mentions = mentions.withColumn("own", array_join(own_words, ""))
    mentions = skew_join(
        mentions,
        known_names.select("letters", "person").toDF("own", "own_person"),
        "own",
        "left",
    )
    has_own_words = sort_array(split("phrase", " ")) == sort_array(own_words)
    is_same = has_own_words | (col("person") == col("own_person"))
    is_similar = lit(False)
    for letters in (_remove_spaces("person"), _remove_spaces("phrase")):
        is_similar |= own_letters.contains(letters) | (
            levenshtein(own_letters, letters, 1) >= 0
        )
    has_surname = array_contains(own_words, _surname("phrase"))
    is_own_name = (
        when(col("form") == "titled", has_surname)
        .when(
            col("form") == "initial",
            has_surname & own_letters.startswith(left("phrase", lit(1))),
        )
        .otherwise(is_same | (~col("exact") & is_similar))
    )
    return mentions.withColumn(
        "person", when(~is_own_name.eqNullSafe(True), col("person"))
    )


def _replace_spans(notes: DataFrame) -> DataFrame:
    """Replace each span with its fake value, if it has one. Spans that overlap an earlier one are skipped."""
    # Tokens alternate separator, word, ..., separator: word i (0-based) is token 2i + 2 (1-based).
    words = regexp_extract_all("note", lit(_WORD_PATTERN), 0)
    separators = split("note", _WORD_PATTERN)
    tokens = flatten(
        zip_with(separators, words, lambda separator, word: array(separator, word))
    )

    def slice_text(start: Column, stop: Column) -> Column:
        return array_join(F.slice("pieces", start, stop - start), "")

    def build_state(text: Column, position: Column, count: Column) -> Column:
        return struct(
            text.alias("note"), position.alias("piece"), count.alias("replacements")
        )

    def apply_span(acc: Column, span: Column) -> Column:
        start = 2 * span["start"] + 2
        stop = start + 2 * span["length"] - 1
        text = concat(
            acc["note"],
            slice_text(acc["piece"], start),
            coalesce(span["fake"], slice_text(start, stop)),
        )
        updated = build_state(
            text, stop, acc["replacements"] + span["fake"].isNotNull().cast("int")
        )
        return when(start >= acc["piece"], updated).otherwise(acc)

    def append_remainder(acc: Column) -> Column:
        return acc.withField(
            "note", concat(acc["note"], slice_text(acc["piece"], size("pieces") + 1))
        )

    tokenized = with_column_evaluated_once(
        notes, "pieces", when(col("spans").isNotNull(), tokens)
    )
    replaced = tokenized.withColumn(
        "new",
        aggregate(
            "spans", build_state(lit(""), lit(1), lit(0)), apply_span, append_remainder
        ),
    )
    return replaced.select(
        "record_id",
        coalesce("new.note", "note").alias("note"),
        zeroifnull("new.replacements").alias("replacements"),
    )
