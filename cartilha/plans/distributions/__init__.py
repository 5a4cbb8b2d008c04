"""Score distribution analysis: percentiles, bands, uncertainty, sketches and samples."""
