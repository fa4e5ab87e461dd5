"""Device behaviour analytics: sessions, click attribution, click paths and identity resolution."""
