"""Order MinHash fingerprints, which are sensitive to changed, repeated and reordered words.

Plain MinHash treats a text as a set. Order MinHash numbers k-mers by occurrence to capture repetition,
and hashes the k-mers selected for each coordinate in text order to capture reordering (Marcais, DeBlasio,
Pandey and Kingsford, "Locality-sensitive hashing for the edit distance", 2019).

Implemented entirely with row-level column expressions, so there is no shuffle and no Python runs on executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.llm.columns import bind_once, text_or_empty, make_temp_column_name

# A token is a word, or a 16-character chunk of a longer one. Many scripts from the Thai Unicode block onwards are
# written without spaces, so each character in that range is its own token.
TOKEN_PATTERN = r"[!-\u0dff]{1,16}+|\S"

_DIGITS_PER_COORDINATE = 8

# Each entry is packed into one integer for fast sorting. From high to low bits: coordinate, round, hash, position.
_POSITION_BITS = 26
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_MIN_HASH_BITS = 10


@dataclass(frozen=True)
class OrderMinHash:
    """Builds fingerprints of ``coordinates`` hashes, each over ``selected`` minimal k-mers of ``kmer_tokens`` tokens.

    Hashing every k-mer for every coordinate would cost O(k-mers * coordinates). Instead, one hash assigns a k-mer
    to a coordinate and ranks it there. Texts with too few k-mers to fill all coordinates get extra hashing rounds
    ("deals"). Later rounds rank after earlier ones, so texts of any length remain comparable (Dahlgaard,
    Knudsen and Thorup, "Fast similarity sketching", 2017).
    """

    kmer_tokens: int = 2
    selected: int = 2
    coordinates: int = 64

    def __post_init__(self):
        if (
            min(self.kmer_tokens, self.selected, self.coordinates - 1) < 1
            or self.coordinates.bit_count() != 1
        ):
            raise ValueError(
                "sizes must be positive, and the number of coordinates a power of two"
            )
        if self._deal_shift < _POSITION_BITS + _MIN_HASH_BITS:
            raise ValueError(
                "so many coordinates and k-mers leave no room for their ranks in 64 bits"
            )

    @property
    def _draws(self) -> int:
        """Minimum number of k-mer assignments, chosen so that fewer than 1% of coordinates are underfilled."""
        return self.coordinates * (2 * self.selected + 3)

    @property
    def _coordinate_shift(self) -> int:
        return 64 - self.coordinates.bit_length()

    @property
    def _deal_shift(self) -> int:
        return self._coordinate_shift - self._draws.bit_length()

    def add_fingerprints(self, df: DataFrame, text: Column, into: str) -> DataFrame:
        """Add the hex fingerprint of ``text`` as column ``into``. Whitespace between tokens does not affect it."""
        temp_columns = []

        def add_temp(value: Column) -> Column:
            """Store ``value`` in a temporary column so it is evaluated once, with codegen outside its lambdas."""
            nonlocal df
            temp_columns.append(make_temp_column_name("step"))
            df = df.withColumn(temp_columns[-1], value)
            return F.col(temp_columns[-1])

        # Pad both ends with boundary tokens so that even an empty text has a k-mer.
        left_pad, right_pad = F.array_repeat(F.lit(""), self.kmer_tokens - 1), F.array(
            F.lit("")
        )
        kmers = add_temp(
            self._kmers(
                add_temp(
                    F.concat(
                        left_pad,
                        F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0),
                        right_pad,
                    )
                )
            )
        )
        sorted_kmers = add_temp(F.sort_array(kmers))
        repeats = add_temp(
            F.filter(
                sorted_kmers,
                lambda entry, i: _high_bits_match(
                    entry, F.get(sorted_kmers, i - 1), _POSITION_BITS
                ),
            )
        )
        occurrences = add_temp(
            F.concat(F.array_except(sorted_kmers, repeats), self._numbered(repeats))
        )
        ranked = add_temp(
            F.sort_array(
                F.concat(
                    occurrences, self._further_deals(occurrences), self._stand_ins()
                )
            )
        )
        deduplicated = add_temp(
            F.when(
                F.size(occurrences) < self._draws, self._dealt_once(ranked)
            ).otherwise(ranked)
        )
        fingerprint = bind_once(
            self._minimal(deduplicated),
            lambda min_entries: self._hashed_tuples(min_entries, kmers),
        )
        # Predicate pushdown of a later filter on the result would inline all steps into each other's lambdas. This
        # always-true condition blocks pushdown, while still letting Spark prune the column if it is unused.
        return df.withColumn(
            into, F.when(F.spark_partition_id() >= 0, fingerprint)
        ).drop(*temp_columns)

    def _entry(self, hash_value: Column, position: Column) -> Column:
        """Pack a hash and a position into a first-round entry."""
        round_mask = (1 << self._coordinate_shift) - (1 << self._deal_shift)
        return hash_value.bitwiseAND(
            (1 << 63) - 1 - round_mask - _POSITION_MASK
        ).bitwiseOR(position.bitwiseAND(_POSITION_MASK))

    def _rehashed(self, entry: Column, salt: Column) -> Column:
        return self._entry(F.xxhash64(F.shiftright(entry, _POSITION_BITS), salt), entry)

    def _kmers(self, tokens: Column) -> Column:
        """Return one entry per k-mer, in text order."""

        def hash_kmer(first_token: Column, i: Column) -> Column:
            return self._entry(
                F.xxhash64(
                    first_token,
                    *(tokens[i + offset] for offset in range(1, self.kmer_tokens))
                ),
                i,
            )

        return F.transform(
            F.slice(tokens, 1, F.size(tokens) - self.kmer_tokens + 1), hash_kmer
        )

    def _numbered(self, repeats: Column) -> Column:
        """Rehash each repeated k-mer, salted with its number of earlier occurrences. ``repeats`` must be sorted."""

        def number_within_runs(run_ends: Column) -> Column:
            run_lengths = F.transform(
                run_ends, lambda end, i: end - F.nvl(F.get(run_ends, i - 1), F.lit(0))
            )
            return F.flatten(
                F.transform(run_lengths, lambda length: F.sequence(F.lit(1), length))
            )

        def mark_run_end(entry: Column, i: Column) -> Column:
            return F.when(
                _high_bits_match(entry, F.get(repeats, i + 1), _POSITION_BITS), 0
            ).otherwise(i + 1)

        def rehash_repeats(repeat_numbers: Column) -> Column:
            return F.transform(
                repeats, lambda entry, i: self._rehashed(entry, -repeat_numbers[i])
            )

        return bind_once(
            bind_once(
                F.array_remove(F.transform(repeats, mark_run_end), 0),
                number_within_runs,
            ),
            rehash_repeats,
        )

    def _further_deals(self, occurrences: Column) -> Column:
        def rehash_for_round(round_index: Column) -> Column:
            round_bits = F.shiftleft(round_index, self._deal_shift)
            return F.transform(
                occurrences,
                lambda entry: self._rehashed(entry, round_index).bitwiseOR(round_bits),
            )

        rounds = F.sequence(F.lit(0), F.ceil(self._draws / F.size(occurrences)) - 1)
        return F.flatten(F.transform(F.array_remove(rounds, 0), rehash_for_round))

    def _stand_ins(self) -> Column:
        """Return padding entries that sort last and point to the first k-mers, so no coordinate is underfilled."""
        step = 1 << self._coordinate_shift
        starts = (
            step - _POSITION_MASK - 1 + position for position in range(self.selected)
        )
        return F.concat(
            *(
                F.sequence(F.lit(start), F.lit((1 << 63) - 1), F.lit(step))
                for start in starts
            )
        )

    def _dealt_once(self, ranked: Column) -> Column:
        """Deduplicate positions within each coordinate, preserving rank order.

        Otherwise a single shared k-mer could be selected twice and make two texts match on that coordinate.
        """
        coordinate_position_mask = (
            (1 << 63) - (1 << self._coordinate_shift) + _POSITION_MASK
        )
        return F.array_distinct(
            F.transform(
                ranked, lambda entry: entry.bitwiseAND(coordinate_position_mask)
            )
        )

    def _minimal(self, ranked: Column) -> Column:
        """Keep the first ``selected`` entries of each coordinate."""

        def is_selected(entry: Column, i: Column) -> Column:
            return (i < self.selected) | ~_high_bits_match(
                entry, F.get(ranked, i - self.selected), self._coordinate_shift
            )

        return F.filter(ranked, is_selected)

    def _hashed_tuples(self, min_entries: Column, kmers: Column) -> Column:
        def hash_coordinate(coordinate: Column) -> Column:
            entries = (
                min_entries[coordinate * self.selected + i]
                for i in range(self.selected)
            )
            positions = F.sort_array(
                F.array(
                    *(
                        entry.bitwiseAND(_POSITION_MASK) % F.size(kmers)
                        for entry in entries
                    )
                )
            )
            hash_value = F.xxhash64(
                coordinate,
                F.transform(
                    positions, lambda i: F.shiftright(kmers[i], _POSITION_BITS)
                ),
            )
            return F.lpad(
                F.hex(F.shiftrightunsigned(hash_value, 32)), _DIGITS_PER_COORDINATE, "0"
            )

        return F.lower(
            F.array_join(
                F.transform(
                    F.sequence(F.lit(0), F.lit(self.coordinates - 1)), hash_coordinate
                ),
                "",
            )
        )


def _high_bits_match(entry: Column, other: Column, from_bit: int) -> Column:
    return entry.bitwiseXOR(other) < 1 << from_bit


def fingerprint_documents(
    documents: DataFrame,
    scheme: OrderMinHash = OrderMinHash(),
    *,
    text_column: str = "text",
    into: str = "fingerprint"
) -> DataFrame:
    """Add the fingerprint of each document's full text as column ``into``, overwriting it if it exists.

    Null texts are treated as empty, and identical texts get identical fingerprints. All rows are preserved,
    including duplicates. Empty input returns an empty DataFrame.
    """
    return scheme.add_fingerprints(documents, text_or_empty(text_column), into)


def compute_fingerprint_similarity(fingerprint: Column, other: Column) -> Column:
    """Return the fraction of matching coordinates: 1 for identical texts, and near 0 for unrelated ones."""
    width = _DIGITS_PER_COORDINATE
    starts = F.sequence(F.lit(1), F.length(fingerprint), F.lit(width))
    left = fingerprint.cast("binary")
    right = other.cast("binary")
    matches = F.filter(
        starts,
        lambda start: F.substring(left, start, width)
        == F.substring(right, start, width),
    )
    return F.size(matches) * width / F.length(fingerprint)
