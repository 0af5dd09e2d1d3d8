"""DataFrame -> DataFrame operators of the listing pipeline and its analyses."""
