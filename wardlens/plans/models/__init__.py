"""Models fitted across publishers. Each job saves its fitted parameters alongside its result."""
