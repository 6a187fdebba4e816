from tapelake.cli import main

main()
