"""DataFrame operators: graphs and walks, the audience expansion, distributed ranking, sparse matrices and relational helpers."""
