"""Store maintenance: corrections, new editions and region dimension updates."""
