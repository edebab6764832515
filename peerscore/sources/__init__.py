"""Reading assessment tables, the long cell export and the result store."""
