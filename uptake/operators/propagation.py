"""Sectors for repositories that say little about themselves, from those their authors also work on.

Known repositories have all their weight on one sector. An author's weights are the mean of their
repositories', and any other repository's are the mean of its authors'. These conditions form a linear
system, which is solved for the authors by conjugate gradients, so long chains of authors take few steps.

Repositories are dealt into blocks. A step sends an author's weights once to each block that holds one of its
repositories, and one sum comes back, so its cost follows the number of authors more than that of their links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.operators.comparisons import metadata_flags, repository_sectors
from uptake.session import work_dir
from uptake.sources.sinks import materialize

#: Steps stop once no weight would change by more than this if all means were taken again.
TOLERANCE = 1e-9
MAX_STEPS = 1000
#: Weights this close count as equal.
TIE = 1e-4
#: Links of a block on average. A task holds a block's links and its authors' weights.
BLOCK_LINKS = 200_000


def author_links(activity: DataFrame) -> DataFrame:
    """Distinct (author, nwo) of the current activity, without bots."""
    current = activity.groupBy("activity_id").agg(F.max_by(F.struct("author", "nwo"), "ingested_at").alias("v")).select("v.*")
    return current.where(F.col("nwo").isNotNull() & F.col("author").isNotNull() & ~F.col("author").endswith("[bot]")).distinct()


def _per_sector(values: dict[str, float]) -> Column:
    """A sector's value; zero if it has none. A parameter of the plan, so its code is compiled once."""
    keys, numbers = F.lit(list(values)).cast("array<string>"), F.lit(list(values.values())).cast("array<double>")
    return F.coalesce(F.try_element_at(F.map_from_arrays(keys, numbers), F.col("sector")), F.lit(0.0))


def _block_means(repositories: pa.Table, weights: pa.Table) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray]]:
    """Per sector: the mean of each repository's authors, then the authors of the block and the sum of these
    means over the repositories of each."""
    lists = repositories["authors"].combine_chunks()
    sizes = np.diff(lists.offsets)
    repository = np.repeat(np.arange(len(lists)), sizes)
    authors, place = np.unique(lists.flatten(), return_inverse=True)
    sectors = weights["sector"].combine_chunks().dictionary_encode()
    at, has = np.searchsorted(authors, weights["author"]), weights["has"].to_numpy()
    for i, sector in enumerate(sectors.dictionary.to_pylist()):
        own, given = sectors.indices.to_numpy() == i, np.zeros(len(authors))
        given[at[own]] = has[own]
        means = np.bincount(repository, given[place], len(lists)) / sizes
        yield sector, means, authors, np.bincount(place, means[repository], len(authors))


def _filled(columns: dict[str, pa.DataType], parts: list[tuple[str, pa.Array, np.ndarray]]) -> pa.Table:
    """Rows of key, sector and value, without those whose value is zero."""
    schema = pa.schema(columns.items())
    tables = [pa.table([pa.array(keys).filter(pa.array(values != 0)), pa.repeat(sector, int((values != 0).sum())),
                        values[values != 0]], schema=schema) for sector, keys, values in parts]
    return pa.concat_tables(tables) if tables else schema.empty_table()


def _sums_of_authors(repositories: pa.Table, weights: pa.Table) -> pa.Table:
    return _filled({"author": pa.int64(), "sector": pa.string(), "back": pa.float64()}, [
        (sector, authors, sums) for sector, _, authors, sums in _block_means(repositories, weights)])


def _means_of_repositories(repositories: pa.Table, weights: pa.Table) -> pa.Table:
    names = repositories["nwo"].combine_chunks()
    return _filled({"nwo": pa.string(), "sector": pa.string(), "weight": pa.float64()}, [
        (sector, names, means) for sector, means, _, _ in _block_means(repositories, weights)])


def spread_sectors(links: DataFrame, known: DataFrame) -> DataFrame:
    """nwo, sector and weight of every repository in ``links`` (author, nwo) that isn't in ``known`` (nwo, sector).

    A repository that no chain of authors ties to a known one gets no row.
    """
    root = work_dir(links.sparkSession, "sector-weights")
    links = materialize(links, root)
    # numbers in place of names; written, so that they stay
    numbers = materialize(links.groupBy("author").agg(F.count(F.lit(1)).alias("repos")).withColumn("id", F.monotonically_increasing_id()), root)
    links = materialize(links.join(numbers, "author").join(known, "nwo", "left").select(F.col("id").alias("author"), "repos", "nwo", "sector"), root)
    is_open = F.col("sector").isNull()
    open_links = links.where(is_open)
    blocks = open_links.count() // BLOCK_LINKS + 1
    block = F.pmod(F.xxhash64("nwo"), F.lit(blocks)).cast("int").alias("block")
    repositories = materialize(open_links.groupBy("nwo").agg(F.collect_list("author").alias("authors")).select("nwo", "authors", block), root)
    # what is known of other authors settles nothing
    authors = materialize(open_links.groupBy("author", "repos").agg(F.collect_set(block).alias("blocks")), root)

    def sent(state: DataFrame, name: str, repositories: DataFrame):
        """The repositories of each block with their authors' ``name``."""
        has = state.select("author", "sector", F.col(name).alias("has")).join(authors, "author").select(
            F.explode("blocks").alias("block"), "author", "sector", "has")
        return repositories.groupBy("block").cogroup(has.groupBy("block"))

    from_known = links.where(~is_open).groupBy("author", "sector").agg(F.count(F.lit(1)).cast("double").alias("rest"))
    repos, zero = authors.select("author", "repos"), F.lit(0.0)
    # weight so far, what is left to explain, and the direction of the next step
    start = from_known.join(repos, "author").select(
        "author", "sector", "repos", zero.alias("weight"), "rest", (F.col("rest") / F.col("repos")).alias("step"))
    rest, step, image = F.col("rest"), F.col("step"), F.col("image")

    def remaining(state: DataFrame) -> tuple[dict[str, float], float]:
        """Per sector the squared norm of what is left, and the largest change that it still makes."""
        rows = state.groupBy("sector").agg(F.sum(rest * rest / F.col("repos")), F.max(F.abs(rest) / F.col("repos"))).collect()
        return {sector: norm for sector, norm, _ in rows}, max((change for _, _, change in rows), default=0.0)

    state = materialize(start, root)
    norms, change = remaining(state)
    for _ in range(MAX_STEPS):
        if change < TOLERANCE:
            break
        back = sent(state, "step", repositories.select("block", "authors")).applyInArrow(_sums_of_authors, "author long, sector string, back double").groupBy(
            "author", "sector").agg(F.sum("back").alias("back"))
        # weights reach further authors with every step
        reached = back.join(state.drop("repos"), ["author", "sector"], "full").join(repos, "author").select(
            "author", "sector", "repos", *[F.coalesce(name, zero).alias(name) for name in ("weight", "rest", "step", "back")])
        tried = materialize(reached.withColumn("image", F.col("repos") * step - F.col("back")).drop("back"), root)
        curves = dict(map(tuple, tried.groupBy("sector").agg(F.sum(step * image)).collect()))
        length = _per_sector({s: norms[s] / curve for s, curve in curves.items() if curve > 0})
        moved = tried.withColumns({"weight": F.col("weight") + length * step, "rest": rest - length * image}).drop("image")
        after, change = remaining(moved)
        turn = _per_sector({s: after[s] / norm for s, norm in norms.items() if norm > 0})
        state = moved.withColumn("step", rest / F.col("repos") + turn * step)
        norms = after
    else:
        raise RuntimeError(f"sector weights didn't settle in {MAX_STEPS} steps")
    return sent(state, "weight", repositories).applyInArrow(_means_of_repositories, "nwo string, sector string, weight double")


def sparse_repository_sectors(activity: DataFrame, repositories: DataFrame, predictions: DataFrame) -> DataFrame:
    """nwo, predicted_naics and share of crawled repositories without description and topics.

    Known are the other crawled repositories with a predicted sector. Sectors whose weights are equal go by
    the smaller code. Repositories without any tie to a known one are left out.
    """
    crawled = metadata_flags(repositories).select("nwo", (~F.col("has.has_description") & ~F.col("has.has_topics")).alias("sparse"))
    crawled = materialize(crawled, work_dir(activity.sparkSession, "described"))
    known = crawled.where("NOT sparse").join(repository_sectors(predictions, ["nwo"]), "nwo").select("nwo", "sector")
    weights = spread_sectors(author_links(activity), known).join(crawled.where("sparse").select("nwo"), "nwo")
    best = weights.groupBy("nwo").agg(F.max("weight").alias("share"), F.collect_list(F.struct("sector", "weight")).alias("all"))
    near = F.filter("all", lambda s: s.weight >= F.col("share") - TIE)
    return best.where("share > 0").select("nwo", F.array_min(F.transform(near, lambda s: s.sector)).alias("predicted_naics"), "share")
