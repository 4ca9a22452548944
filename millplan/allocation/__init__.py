"""Supply allocation, order sequencing and coil cut planning."""
