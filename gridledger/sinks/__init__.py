"""Writers: partitioned Parquet archives updated by key, staged batches and bulk-index exports."""
