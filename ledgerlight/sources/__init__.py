"""Reading the extract and the dimensions; sinks; synthetic inputs."""
