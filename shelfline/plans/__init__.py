"""End-to-end jobs: batch loads, the warehouse build and the weekly refresh."""
