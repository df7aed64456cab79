"""Column expressions: tag parsing, FEN material, results, annotations and sampling."""
