"""Jobs that parse raw captures (HTML pages, CSV downloads and PDFs) into rows."""
