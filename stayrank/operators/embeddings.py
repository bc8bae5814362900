"""Collaborative filtering: relevance matrices and the embeddings obtained by factorizing them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrank.functions.expressions import with_expressions, highest_first
from stayrank.functions.outcomes import RELEVANCE
from stayrank.operators.groups import Groups, add_row_numbers
from stayrank.operators.history import DESTINATION, HOTEL
from stayrank.operators.joins import join_lookup
from stayrank.operators.svd import truncated_svd
from stayrank.sources.storage import checkpoint

EMBEDDING_SIZE = 20


def build_search_relevance_matrix(log_df: DataFrame) -> DataFrame:
    """Build the search-by-hotel matrix, summing relevance when a hotel appears more than once in a search."""
    return log_df.groupBy("srch_id", HOTEL).agg(
        F.expr(f"sum({RELEVANCE}) AS relevance")
    )


def build_destination_relevance_matrix(log_df: DataFrame) -> DataFrame:
    """Build the destination-by-hotel matrix from the maximum relevance of each pair."""
    return log_df.groupBy(DESTINATION, HOTEL).agg(
        F.expr(f"max({RELEVANCE}) AS relevance")
    )


def add_dense_index(
    df: DataFrame, key: str, output_col: str, keys_df: DataFrame | None = None
) -> DataFrame:
    """Add the zero-based index of each row's ``key`` among the distinct keys in ascending order."""
    ids_df = checkpoint((df if keys_df is None else keys_df).select(key).distinct())
    global_group = Groups.of(ids_df)
    index_df = with_expressions(
        add_row_numbers(ids_df, global_group, [key], output_col),
        {output_col: f"{output_col} - 1"},
    )
    return join_lookup(df, index_df, key, global_group.n_rows)


def add_matrix_indexes(matrix_df: DataFrame, row_key: str) -> DataFrame:
    """Add the contiguous ``row_index`` and ``col_index`` that sparse matrix libraries expect."""
    matrix_df = checkpoint(matrix_df)
    indexed_df = add_dense_index(
        add_dense_index(matrix_df, row_key, "row_index"), HOTEL, "col_index", matrix_df
    )
    return indexed_df.select(row_key, HOTEL, "row_index", "col_index", "relevance")


def expand_vector(vector_col: str, size: int = EMBEDDING_SIZE) -> dict[str, str]:
    """Build expressions that expand an array column into ``<vector_col>_0``, ``<vector_col>_1`` and so on."""
    return {f"{vector_col}_{i}": f"get({vector_col}, {i})" for i in range(size)}


def _to_matrix_entries(matrix_df: DataFrame, row_key: str) -> DataFrame:
    return matrix_df.selectExpr(
        f"{row_key} AS row", f"{HOTEL} AS column", "relevance AS value"
    )


def _filter_engaged_rows(log_df: DataFrame) -> DataFrame:
    """Keep the few rows that produce non-zero matrix entries, using a filter that is pushed down to the scan."""
    return log_df.filter("booking_bool = 1 OR click_bool = 1")


@dataclass(frozen=True)
class Embedding:
    """Learned vectors for one id column. Unseen or never-clicked ids get a zero vector."""

    key: str
    vectors: DataFrame
    n_vectors: int
    seen_ids: DataFrame
    size: int

    def attach(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's vector as ``output_col``."""
        df = join_lookup(
            df,
            self.vectors.toDF(self.key, output_col),
            self.key,
            self.n_vectors,
            self.size,
        )
        return with_expressions(df, self._zeros(output_col))

    def attach_with_flag(
        self, df: DataFrame, output_col: str, seen_col: str
    ) -> DataFrame:
        """Like ``attach``, but the same join also flags ids seen during fitting in ``seen_col``."""
        ids_df = checkpoint(self.seen_ids)
        df = join_lookup(
            df, self.attach(ids_df, output_col), self.key, ids_df.count(), self.size
        )
        return with_expressions(
            df, {seen_col: f"{output_col} IS NOT NULL", **self._zeros(output_col)}
        )

    def _zeros(self, vector_col: str) -> dict[str, str]:
        return {vector_col: f"coalesce({vector_col}, array_repeat(0D, {self.size}))"}

    def table(self, output_col: str) -> DataFrame:
        """Return one row per id seen during fitting, with its vector as ``output_col``."""
        return self.attach(self.seen_ids, output_col)


def fit_hotel_factors(log_df: DataFrame, size: int = EMBEDDING_SIZE) -> Embedding:
    """Fit latent hotel factors as the right singular vectors of the search-by-hotel matrix."""
    factors = truncated_svd(
        _to_matrix_entries(
            build_search_relevance_matrix(_filter_engaged_rows(log_df)), "srch_id"
        ),
        size,
    )
    return Embedding(
        HOTEL, factors.columns, factors.n_columns, log_df.select(HOTEL).distinct(), size
    )


def add_interactions(df: DataFrame, size: int = EMBEDDING_SIZE) -> DataFrame:
    """Add the element-wise product (``svd_interact``) and dot product (``svd_dot_product``) of both embeddings."""
    products = f"coalesce(zip_with(svd_user, svd_hotel, (a, b) -> a * b), array_repeat(0D, {size}))"
    df = with_expressions(df, {"svd_interact": products})
    return with_expressions(
        df, {"svd_dot_product": "aggregate(svd_interact, 0D, (total, x) -> total + x)"}
    )


@dataclass(frozen=True)
class Affinity:
    """Destination and hotel embeddings whose dot product reconstructs a pair's relevance."""

    destinations: Embedding
    hotels: Embedding

    @classmethod
    def fit(cls, log_df: DataFrame, size: int = EMBEDDING_SIZE) -> "Affinity":
        """Factorize the destination-by-hotel matrix, keeping the rank below the number of hotels."""
        hotels_df = log_df.select(HOTEL).distinct()
        entries_df = _to_matrix_entries(
            build_destination_relevance_matrix(_filter_engaged_rows(log_df)),
            DESTINATION,
        )
        factors = truncated_svd(
            entries_df, size, max_rank=hotels_df.limit(size + 1).count() - 1
        )
        return cls(
            Embedding(
                DESTINATION,
                factors.rows,
                factors.n_rows,
                log_df.select(DESTINATION).distinct(),
                size,
            ),
            Embedding(HOTEL, factors.columns, factors.n_columns, hotels_df, size),
        )

    def sides(self) -> dict[str, Embedding]:
        """Return both embeddings, keyed by output column name."""
        return {"svd_user": self.destinations, "svd_hotel": self.hotels}

    def apply(self, df: DataFrame) -> DataFrame:
        """Add both embeddings and their interaction features."""
        for name, embedding in self.sides().items():
            df = embedding.attach(df, name)
        return add_interactions(df, self.hotels.size)

    def apply_with_flag(self, df: DataFrame) -> DataFrame:
        """Like ``apply``, but also add ``both_seen``: whether the destination and hotel were seen during fitting."""
        seen_cols = [f"_{name}_seen" for name in self.sides()]
        for seen_col, (name, embedding) in zip(seen_cols, self.sides().items()):
            df = embedding.attach_with_flag(df, name, seen_col)
        return with_expressions(
            add_interactions(df, self.hotels.size),
            {"both_seen": " AND ".join(seen_cols)},
        ).drop(*seen_cols)

    def recommend(self, pairs_df: DataFrame) -> DataFrame:
        """Score distinct (destination, hotel) pairs and rank the hotels within each destination."""
        scored_df = checkpoint(
            self.apply(pairs_df).selectExpr(
                *pairs_df.columns, "svd_dot_product AS score"
            )
        )
        order = [highest_first("score"), HOTEL]
        ranked_df = add_row_numbers(
            scored_df, Groups.of(scored_df, [DESTINATION]), order, "place"
        )
        return ranked_df.selectExpr(
            *scored_df.columns, "int(place) AS rank_in_destination"
        )
