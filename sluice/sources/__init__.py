"""Where rows come from: landed-line tables, feed configuration, file listings and catalogs."""
