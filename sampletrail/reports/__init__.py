"""Business reports. Each takes a session and ``data_dir``, a built warehouse or a folder of exports."""
