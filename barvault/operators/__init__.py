"""DataFrame-to-DataFrame operators over bars, spans, catalogs and listings."""
