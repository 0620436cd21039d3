from cargotide.cli import main

main()
