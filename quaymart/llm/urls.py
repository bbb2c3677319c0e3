"""Filter URLs against allow and block rules stored in a sorted, memory-mapped array of hashes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    every,
    lit,
    octet_length,
    regexp_extract,
    shiftleft,
    struct,
    translate,
    xxhash64,
)

from quaymart.llm.corpus import store
from quaymart.llm.words import concat_ranges
from quaymart.storage import files

ALLOW, BLOCK = "allow", "block"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Must match the seed of Spark's xxhash64, which generates the index keys.
_SEED = 42


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`. Empty if null or missing `://`."""
    return _ascii_lower(coalesce(regexp_extract(url, "://([^/?#]*)", 1), lit("")))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`. Empty if null or missing `://`."""
    return coalesce(regexp_extract(url, "://[^/?#]*([^?#]*)", 1), lit(""))


class UrlFilter:
    """Compiles rules (columns `host`, `path` and `verdict`) into one index file that every executor memory-maps.

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path; a null path is treated as
    empty and matches all paths. The longest match takes precedence, with ties broken by the longer host. A rule
    listed with both verdicts blocks. Rules without a host are ignored.

    The whole file is distributed to each executor, so rule sets larger than `max_bytes` are rejected. An executor's
    workers share the mapped pages and read only those a lookup needs. Keys are truncated to their low `key_bits`;
    fewer bits cause more hash collisions but do not change the results.
    """

    def __init__(
        self,
        rules: DataFrame,
        *,
        default: str = ALLOW,
        max_bytes: int = 256 << 20,
        key_bits: int = 64,
    ):
        spark = rules.sparkSession
        self._default = default
        self._shift = 64 - key_bits
        host = _ascii_lower(col("host"))
        path = coalesce("path", lit(""))
        is_valid = (
            col("verdict").isin(ALLOW, BLOCK)
            & ~host.contains("/")
            & ((path == "") | path.startswith("/"))
        )
        compiled = rules.filter(host != "").groupBy(
            host.alias("host"), path.alias("path")
        )
        compiled = compiled.agg(
            F.max("verdict").alias("verdict"),
            every(is_valid.eqNullSafe(True)).alias("sound"),
        )
        compiled = store(
            compiled.withColumn("rule", concat("host", "path")), "url-rules"
        )

        lengths = (collect_set(octet_length(part)) for part in ("host", "path"))
        summary = compiled.agg(
            every("sound"), F.sum(octet_length("rule") + 24), *lengths
        ).first()
        all_valid, size, self._host_lengths, self._path_lengths = summary
        if all_valid is False or default not in (ALLOW, BLOCK):
            raise ValueError(
                "hosts have no '/', paths start with it, and verdicts are allow or block"
            )
        if (size or 0) > max_bytes:
            raise ValueError(f"the rules take {size} bytes, more than max_bytes")

        key = shiftleft(xxhash64("rule"), self._shift).alias("key")
        table = (
            compiled.select(key, "rule", "verdict")
            .orderBy("key")
            .toArrow()
            .combine_chunks()
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, table.schema) as writer:
            writer.write_table(table)
        uri = files.qualify_uri(
            spark, files.create_scratch_folder(spark, "url-index") + ".arrow"
        )
        files.write_bytes(spark, uri, sink.getvalue().to_pybytes())
        spark.sparkContext.addFile(uri)
        self._file_name = uri.rpartition("/")[2]

    def judge(self, url: Column) -> Column:
        """Return a struct of `host`, `path`, the best-matching `rule` (or null) and its `verdict` (or the default)."""
        file_name, shift = self._file_name, self._shift
        host_lengths = sorted(self._host_lengths)
        path_lengths = sorted(self._path_lengths)

        def match_rules(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            with pa.memory_map(SparkFiles.get(file_name)) as mapped_file:
                index = pa.ipc.open_file(mapped_file).read_all()
                for hosts, paths in batches:
                    url_parts = zip(hosts.to_pylist(), paths.to_pylist(), strict=True)
                    yield _find_first_matching_rules(
                        index,
                        [
                            _generate_candidate_rules(*url, host_lengths, path_lengths)
                            for url in url_parts
                        ],
                        shift,
                    )

        host, path = url_host(url), url_path(url)
        best_match = arrow_udf(match_rules, "rule string, verdict string")(
            host.cast("binary"), path.cast("binary")
        )
        verdict = coalesce(best_match["verdict"], lit(self._default))
        return struct(
            host.alias("host"),
            path.alias("path"),
            best_match["rule"].alias("rule"),
            verdict.alias("verdict"),
        )

    def allows(self, url: Column) -> Column:
        return self.judge(url)["verdict"] == ALLOW


def _ascii_lower(text: Column) -> Column:
    return translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def _generate_candidate_rules(
    host: bytes, path: bytes, host_lengths: list[int], path_lengths: list[int]
) -> list[bytes]:
    """Return every rule with the given host and path lengths that would match a URL, in order of precedence."""
    domains = [
        host[-size:]
        for size in reversed(host_lengths)
        if size == len(host) or host[-size - 1 : -size] == b"."
    ]
    prefixes = [path[:size] for size in path_lengths if size <= len(path)]
    return sorted(
        (domain + prefix for domain in domains for prefix in prefixes),
        key=len,
        reverse=True,
    )


def _find_first_matching_rules(
    index: pa.Table, candidates_per_url: list[list[bytes]], shift: int
) -> pa.StructArray:
    """Return the `rule` and `verdict` of each URL's first candidate that exists in the index."""
    candidates = [rule for rules in candidates_per_url for rule in rules]
    url_ids = np.repeat(
        np.arange(len(candidates_per_url)), [len(rules) for rules in candidates_per_url]
    )
    keys = (
        np.array(
            [xxhash.xxh64_intdigest(rule, _SEED) for rule in candidates], np.uint64
        )
        << shift
    ).view(np.int64)
    index_keys = index["key"].to_numpy()
    starts, stops = (
        np.searchsorted(index_keys, keys, side) for side in ("left", "right")
    )

    candidate_ids = np.repeat(np.arange(len(candidates)), stops - starts)
    index_rows = concat_ranges(starts, stops - starts)
    is_match = pc.equal(
        pa.array(candidates, pa.binary()).take(candidate_ids),
        index["rule"].take(index_rows).cast(pa.binary()),
    )
    candidate_ids = candidate_ids[is_match.to_numpy()]
    index_rows = index_rows[is_match.to_numpy()]

    matched_url_ids, first_matches = np.unique(
        url_ids[candidate_ids], return_index=True
    )
    rows = np.full(len(candidates_per_url), -1)
    rows[matched_url_ids] = index_rows[first_matches]
    return (
        index.drop_columns("key")
        .take(pa.array(rows, mask=rows < 0))
        .to_struct_array()
        .combine_chunks()
    )
