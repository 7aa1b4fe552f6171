"""Writers for files, exports, versioned tables and warehouse tables."""
